-- uses: daily_runs as runs, visits
WITH versions AS (
    SELECT arrival_event_id, imo_number, port_code, visit_rank, vessel_name, berth_id, cargo_type, shipping_line,
           arrived_at, departed_at, expected_duration_hrs::DOUBLE AS expected_duration_hrs,
           actual_duration_hrs::DOUBLE AS actual_duration_hrs, delay_hrs::DOUBLE AS delay_hrs, is_delayed,
           list(as_of) AS seen_at
    FROM visits GROUP BY ALL
)
SELECT * EXCLUDE (seen_at, last_run),
       CASE WHEN len(seen_at) = 3 THEN last_run - INTERVAL 2 DAY
            WHEN list_contains(seen_at, last_run - INTERVAL 1 DAY) THEN last_run - INTERVAL 1 DAY
            ELSE last_run END AS changed_at
FROM versions, (SELECT max(as_of) AS last_run FROM runs)
WHERE list_contains(seen_at, last_run)
