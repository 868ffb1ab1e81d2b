SELECT count(*) AS unresolved_alerts, if(count(*) > 0, 'red', 'green') AS band FROM alert_log WHERE NOT notified
