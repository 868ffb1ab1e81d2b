-- The breaches of the current hour that the log does not hold yet.
-- uses: scores, logged_alerts
SELECT *, 'CONGESTION_' || congestion_level AS alert_type
FROM scores s
WHERE score_hour = date_trunc('hour', as_of) AND congestion_score >= 75 AND NOT EXISTS (
    FROM logged_alerts a
    WHERE a.port_code = s.port_code AND a.alert_type = 'CONGESTION_' || s.congestion_level
      AND a.triggered_at >= s.score_hour
)
