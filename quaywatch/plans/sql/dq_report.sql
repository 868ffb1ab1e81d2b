-- A surrogate id is unique and present exactly if the natural key behind it is.
-- uses: raw_events, staged, visits, scores
WITH cells AS (
    SELECT 'vessel_events' AS model, * FROM (SELECT event_id, port_code, event_type, cargo_type FROM raw_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ports', 'port_code', port_code FROM ports
    UNION ALL
    SELECT 'stg_vessel_events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM staged)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vessel_turnaround', * FROM (SELECT arrival_event_id AS turnaround_id, COLUMNS(*)::VARCHAR FROM visits)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'congestion_scores', * FROM (
        SELECT score_hour || port_code AS score_id, port_code, congestion_score::VARCHAR AS congestion_score,
               congestion_level
        FROM scores
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), tests AS (
    SELECT model, test, unnest(names) AS column_name FROM (VALUES
        ('vessel_events', 'unique', ['event_id']),
        ('vessel_events', 'not_null', ['event_id', 'port_code']),
        ('vessel_events', 'accepted_values', ['event_type', 'cargo_type']),
        ('vessel_events', 'relationships', ['port_code']),
        ('ports', 'unique', ['port_code']),
        ('ports', 'not_null', ['port_code']),
        ('stg_vessel_events', 'unique', ['event_id']),
        ('stg_vessel_events', 'not_null', ['event_id', 'port_code', 'event_type', 'cargo_type', 'event_hour',
                                           'is_peak_hour', 'gross_tonnage', 'expected_duration_hrs']),
        ('stg_vessel_events', 'accepted_values', ['event_type', 'cargo_type']),
        ('stg_vessel_events', 'relationships', ['port_code']),
        ('vessel_turnaround', 'unique', ['turnaround_id']),
        ('vessel_turnaround', 'not_null', ['turnaround_id', 'port_code', 'imo_number', 'arrived_at']),
        ('vessel_turnaround', 'relationships', ['port_code']),
        ('vessel_turnaround', 'positive', ['actual_duration_hrs']),
        ('congestion_scores', 'unique', ['score_id']),
        ('congestion_scores', 'not_null', ['score_id', 'port_code', 'congestion_score']),
        ('congestion_scores', 'accepted_values', ['congestion_level']),
        ('congestion_scores', 'in_range', ['congestion_score'])
    ) AS declared(model, test, names)
)
SELECT model, test, column_name, coalesce(sum(CASE test
           WHEN 'unique' THEN (value IS NOT NULL AND n > 1)::INT
           WHEN 'not_null' THEN if(value IS NULL, n, 0)
           WHEN 'relationships' THEN if(value IS NOT NULL AND value NOT IN (SELECT port_code FROM ports), n, 0)
           WHEN 'positive' THEN if(try_cast(value AS DOUBLE) <= 0, n, 0)
           WHEN 'in_range' THEN if(try_cast(value AS DOUBLE) NOT BETWEEN 0 AND 100, n, 0)
           ELSE (NOT list_contains(CASE column_name
               WHEN 'event_type' THEN ['ARRIVAL', 'DEPARTURE']
               WHEN 'cargo_type' THEN ['CONTAINER', 'RORO', 'BULK', 'TANKER', 'PASSENGER', 'GENERAL']
               ELSE ['LOW', 'MODERATE', 'HIGH', 'CRITICAL'] END, value))::INT
       END), 0)::BIGINT AS failures, failures = 0 AS passed
FROM tests LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (model, column_name)
GROUP BY model, test, column_name
