-- uses: classified_lines
SELECT event_id, m ->> 'vessel_name' AS vessel_name, m ->> 'imo_number' AS imo_number, m ->> 'port_code' AS port_code,
       (m ->> 'berth_id')::INT AS berth_id, m ->> 'event_type' AS event_type, m ->> 'cargo_type' AS cargo_type,
       m ->> 'shipping_line' AS shipping_line, (m ->> 'gross_tonnage')::INT AS gross_tonnage,
       round((m ->> 'draft_meters')::DECIMAL(38, 18), 1)::DOUBLE AS draft_meters,
       round((m ->> 'expected_duration_hrs')::DECIMAL(38, 18), 1)::DOUBLE AS expected_duration_hrs,
       timezone('UTC', (m ->> 'event_timestamp')::TIMESTAMPTZ) AS event_timestamp,
       coalesce(m ->> 'source', 'synthetic') AS source, received_at AS ingested_at
FROM classified_lines WHERE reason IS NULL
