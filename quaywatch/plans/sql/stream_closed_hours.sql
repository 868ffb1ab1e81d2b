-- Reports dated over four hours ahead count, but close no hour.
-- uses: timely as usable, stream_hourly_counts
SELECT * FROM stream_hourly_counts
WHERE event_hour_start + INTERVAL 11 HOUR
      <= (SELECT max(event_timestamp) FROM usable WHERE event_timestamp <= ingested_at + INTERVAL 4 HOUR)
