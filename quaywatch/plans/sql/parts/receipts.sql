-- Each delivery receipt once.
SELECT DISTINCT * REPLACE (timezone('UTC', attempted_at) AS attempted_at) FROM alert_deliveries
