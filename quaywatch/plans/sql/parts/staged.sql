-- The staged events as each run sees them.
-- uses: usable, runs
SELECT *,
       timezone('Asia/Manila', timezone('UTC', event_timestamp)) AS local_time,
       local_time::DATE AS event_date,
       hour(local_time)::INT AS event_hour,
       event_hour BETWEEN 6 AND 20 AS is_peak_hour
FROM usable JOIN runs ON ingested_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, event_id ORDER BY ingested_at DESC) = 1
