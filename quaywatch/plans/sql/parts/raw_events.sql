-- The raw events, with their instants as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', event_timestamp) AS event_timestamp, timezone('UTC', ingested_at) AS ingested_at)
FROM vessel_events
