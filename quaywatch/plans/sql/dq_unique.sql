-- uses: raw_events
SELECT event_id, count(*) AS row_count, count(DISTINCT ingested_at) AS sendings,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       event_id IN (SELECT event_id FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM raw_events)
                    GROUP BY event_id HAVING count(*) > 1) AS conflicting
FROM raw_events GROUP BY event_id HAVING count(*) > 1
