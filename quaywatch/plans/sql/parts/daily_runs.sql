-- Three runs a day apart, the last at the newest ingestion.
-- uses: raw_events
SELECT (SELECT max(ingested_at) FROM raw_events) - to_days(back::INT) AS as_of FROM range(3) AS days(back)
