-- uses: ingest_event_feed
SELECT * FROM ingest_event_feed
