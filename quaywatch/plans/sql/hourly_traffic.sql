-- uses: staged, visits
WITH waits AS (
    SELECT arrival_event_id AS event_id, (coalesce(actual_duration_hrs, expected_duration_hrs) * 100)::BIGINT AS wait
    FROM visits
)
SELECT port_code, date_trunc('hour', event_timestamp) AS event_hour_start,
       count(wait) AS arrivals, count(*) - count(wait) AS departures,
       sign(sum(wait)) * ((2 * abs(sum(wait)) + count(wait)) // (2 * count(wait))) / 100 AS avg_wait_hours,
       max(wait) / 100 AS max_wait_hours
FROM staged LEFT JOIN waits USING (event_id) GROUP BY ALL
