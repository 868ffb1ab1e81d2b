-- uses: raw_events, usable
WITH checked AS (
    SELECT *, list_filter([
        if(vessel_name IS NULL, 'vessel_name', NULL),
        if(imo_number IS NULL, 'imo_number', NULL),
        if(port_code IS NULL, 'port_code', NULL),
        if(berth_id IS NULL, 'berth_id', NULL),
        if(event_type IN ('ARRIVAL', 'DEPARTURE'), NULL, 'event_type'),
        if(cargo_type IN ('CONTAINER', 'RORO', 'BULK', 'TANKER', 'PASSENGER', 'GENERAL'), NULL, 'cargo_type'),
        if(gross_tonnage > 0, NULL, 'gross_tonnage'),
        if(draft_meters > 0, NULL, 'draft_meters'),
        if(expected_duration_hrs > 0, NULL, 'expected_duration_hrs'),
        if(event_timestamp IS NULL, 'event_timestamp', NULL)
    ], lambda rule: rule IS NOT NULL) AS failed
    FROM raw_events
)
SELECT event_id, ingested_at, source, failed[1] AS first_failed_rule, len(failed)::INT AS failed_rules,
       count(*) AS copies, event_id IN (SELECT event_id FROM usable) AS recovered
FROM checked WHERE len(failed) > 0 GROUP BY event_id, ingested_at, source, failed
