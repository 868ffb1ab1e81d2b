-- uses: logged_alerts, receipts
SELECT alert_id, port_code, alert_type, triggered_at, a.notified OR first_success IS NOT NULL AS notified,
       if(NOT a.notified AND first_success IS NOT NULL, first_success, a.notified_at) AS notified_at,
       NOT a.notified AND first_success IS NOT NULL AS changed
FROM logged_alerts a
LEFT JOIN (SELECT alert_id, min(attempted_at) AS first_success FROM receipts WHERE delivered GROUP BY ALL)
    USING (alert_id)
