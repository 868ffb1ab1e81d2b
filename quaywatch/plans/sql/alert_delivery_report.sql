-- uses: logged_alerts, receipts
WITH per_alert AS (
    SELECT alert_id, triggered_at, alert_type, count(delivery_id) AS tries,
           (epoch_us(min(attempted_at) FILTER (delivered)) - epoch_us(triggered_at)) / 1e6 AS latency_s
    FROM logged_alerts LEFT JOIN receipts USING (alert_id) GROUP BY alert_id, triggered_at, alert_type
)
SELECT triggered_at::DATE AS utc_date, alert_type, count(*) AS alerts, sum(tries)::BIGINT AS attempts,
       count(*) FILTER (tries = 0) AS never_attempted, count(latency_s) AS delivered_alerts,
       median(latency_s) AS median_latency_s, max(latency_s) AS max_latency_s
FROM per_alert GROUP BY ALL
