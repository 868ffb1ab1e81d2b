WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM vessel_events) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), rules AS (
    SELECT 'not_null' AS rule, column_name, NULL AS longest
    FROM (DESCRIBE vessel_events) WHERE column_name != 'shipping_line'
    UNION ALL
    SELECT 'max_length', * FROM (VALUES ('vessel_name', 120), ('imo_number', 20), ('port_code', 5), ('event_type', 15),
                                        ('cargo_type', 20), ('shipping_line', 80), ('source', 20))
    UNION ALL
    SELECT 'check', unnest(['event_type', 'cargo_type', 'gross_tonnage', 'draft_meters', 'expected_duration_hrs']), NULL
), counted AS (
    SELECT rule, r.column_name, count(c.column_name) FILTER (CASE
               WHEN rule = 'not_null' THEN value IS NULL
               WHEN rule = 'max_length' THEN length(value) > longest
               WHEN r.column_name = 'event_type' THEN value NOT IN ('ARRIVAL', 'DEPARTURE')
               WHEN r.column_name = 'cargo_type'
                   THEN value NOT IN ('CONTAINER', 'RORO', 'BULK', 'TANKER', 'PASSENGER', 'GENERAL')
               ELSE try_cast(value AS DOUBLE) <= 0 END) AS violations
    FROM rules r LEFT JOIN cells c ON r.column_name = c.column_name GROUP BY ALL
    UNION ALL
    SELECT 'primary_key', 'event_id', count(*) - count(DISTINCT event_id) FROM vessel_events
)
SELECT *, violations = 0 AS passed FROM counted
