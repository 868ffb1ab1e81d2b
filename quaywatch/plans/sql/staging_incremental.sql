-- uses: staged_by_mark
SELECT event_id, vessel_name, imo_number, port_code, berth_id::INT AS berth_id, event_type, cargo_type, shipping_line,
       gross_tonnage, draft_meters::DOUBLE AS draft_meters, expected_duration_hrs::DOUBLE AS expected_duration_hrs,
       event_date, event_hour, is_peak_hour, event_timestamp, ingested_at, updated_at
FROM staged_by_mark
