SELECT 'event_type' AS column_name, event_type AS bad_value, count(*) AS row_count
FROM vessel_events WHERE event_type NOT IN ('ARRIVAL', 'DEPARTURE') GROUP BY event_type
UNION ALL
SELECT 'cargo_type', cargo_type, count(*)
FROM vessel_events WHERE cargo_type NOT IN ('CONTAINER', 'RORO', 'BULK', 'TANKER', 'PASSENGER', 'GENERAL')
GROUP BY cargo_type
