-- uses: raw_events, runs
SELECT coalesce(strftime(event_timestamp, '%Y-%m-%d'), 'undated') AS event_day,
       count(*) AS row_count, count(DISTINCT event_id) AS event_ids,
       count(*) FILTER (ingested_at > as_of - INTERVAL 24 HOUR) AS added_rows,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM raw_events, runs GROUP BY ALL
