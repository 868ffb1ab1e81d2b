-- The raw events after the feed is appended.
-- uses: raw_events as seed_events, ingest_event_feed
SELECT * FROM seed_events
UNION ALL
SELECT * REPLACE (draft_meters::DECIMAL(4, 1) AS draft_meters,
                  expected_duration_hrs::DECIMAL(5, 1) AS expected_duration_hrs)
FROM ingest_event_feed
