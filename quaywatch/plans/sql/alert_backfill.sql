-- uses: congestion_scores, logged_alerts
SELECT port_code, score_hour AS triggered_at, 'CONGESTION_' || congestion_level AS alert_type, congestion_score,
       75::DOUBLE AS threshold_value
FROM congestion_scores s
WHERE congestion_score >= 75 AND NOT EXISTS (
    FROM logged_alerts a
    WHERE a.port_code = s.port_code AND a.alert_type = 'CONGESTION_' || s.congestion_level
      AND date_trunc('hour', a.triggered_at) = s.score_hour
)
