-- uses: raw_events
SELECT event_id, event_timestamp, port_code, vessel_name, event_type, cargo_type, berth_id::INT AS berth_id,
       gross_tonnage, expected_duration_hrs::DOUBLE AS expected_duration_hrs
FROM raw_events WHERE event_timestamp IS NOT NULL
ORDER BY event_timestamp DESC, event_id, ingested_at DESC LIMIT 50
