-- The usable reports that came within six hours of their hour's end.
-- uses: usable as all_usable
SELECT * FROM all_usable WHERE ingested_at < date_trunc('hour', event_timestamp) + INTERVAL 7 HOUR
