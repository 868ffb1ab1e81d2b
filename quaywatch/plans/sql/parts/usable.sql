-- The raw rows that pass the gate, trimmed.
-- uses: raw_events
SELECT * REPLACE (trim(vessel_name, ' ') AS vessel_name, trim(imo_number, ' ') AS imo_number)
FROM raw_events
WHERE COLUMNS(['vessel_name', 'imo_number', 'port_code', 'berth_id', 'event_timestamp']) IS NOT NULL
  AND list_contains(['ARRIVAL', 'DEPARTURE'], event_type)
  AND list_contains(['CONTAINER', 'RORO', 'BULK', 'TANKER', 'PASSENGER', 'GENERAL'], cargo_type)
  AND gross_tonnage > 0 AND draft_meters > 0 AND expected_duration_hrs > 0
