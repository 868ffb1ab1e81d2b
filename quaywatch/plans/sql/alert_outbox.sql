-- uses: mark_notified, receipts
SELECT m.alert_id, m.port_code, m.triggered_at,
       (SELECT count(*) FROM receipts r WHERE r.alert_id = m.alert_id AND NOT delivered) AS failed_attempts,
       '[PORT ALERT] Congestion at ' || coalesce(port_name, m.port_code) AS email_subject,
       message AS email_body, json_object('text', message)::VARCHAR AS webhook_body
FROM mark_notified m JOIN alert_log USING (alert_id) LEFT JOIN ports ON ports.port_code = m.port_code
WHERE NOT m.notified
