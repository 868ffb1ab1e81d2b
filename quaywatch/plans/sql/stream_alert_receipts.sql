-- uses: logged_alerts, receipts
SELECT delivery_id, alert_id, port_code, channel, triggered_at, attempted_at,
       (epoch_us(attempted_at) - epoch_us(triggered_at)) / 1e6 AS latency_s
FROM receipts JOIN logged_alerts USING (alert_id)
WHERE delivered AND attempted_at BETWEEN triggered_at AND triggered_at + INTERVAL 15 MINUTE
