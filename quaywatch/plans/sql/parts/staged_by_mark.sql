-- The staged events that three daily loads above the high-water mark leave.
-- uses: daily_runs, usable
WITH seen AS (
    SELECT * FROM usable
    JOIN (SELECT as_of AS updated_at, row_number() OVER (ORDER BY as_of) AS run FROM daily_runs)
      ON ingested_at <= updated_at
    WHERE event_timestamp > TIMESTAMP '1970-01-01'
), first_load AS (
    SELECT DISTINCT ON (event_id) * FROM seen WHERE run = 1 ORDER BY ingested_at DESC
), second_load AS (
    SELECT DISTINCT ON (event_id) * FROM seen
    WHERE run = 2 AND (event_timestamp <= (SELECT max(event_timestamp) FROM first_load)) IS NOT TRUE
    ORDER BY ingested_at DESC
), two_loads AS (
    FROM first_load UNION ALL FROM second_load
), third_load AS (
    SELECT DISTINCT ON (event_id) * FROM seen
    WHERE run = 3 AND (event_timestamp <= (SELECT max(event_timestamp) FROM two_loads)) IS NOT TRUE
    ORDER BY ingested_at DESC
)
SELECT DISTINCT ON (event_id) *,
       timezone('Asia/Manila', timezone('UTC', event_timestamp)) AS local_time,
       local_time::DATE AS event_date,
       hour(local_time)::INT AS event_hour,
       event_hour BETWEEN 6 AND 20 AS is_peak_hour
FROM (FROM two_loads UNION ALL FROM third_load) ORDER BY run DESC
