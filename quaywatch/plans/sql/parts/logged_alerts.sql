-- The alert log, with its instants as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', triggered_at) AS triggered_at, timezone('UTC', notified_at) AS notified_at)
FROM alert_log
