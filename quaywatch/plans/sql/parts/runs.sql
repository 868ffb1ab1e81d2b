-- One run, at the newest ingestion.
-- uses: raw_events
SELECT max(ingested_at) AS as_of FROM raw_events
