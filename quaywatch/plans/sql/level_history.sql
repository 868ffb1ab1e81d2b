-- uses: congestion_scores
SELECT port_code, score_hour AS valid_from,
       lead(score_hour) OVER (PARTITION BY port_code ORDER BY score_hour) AS valid_to, valid_to IS NULL AS is_current,
       congestion_score, congestion_level, berth_utilisation_pct, active_vessels
FROM congestion_scores s
WHERE NOT EXISTS (
    FROM congestion_scores b
    WHERE b.port_code = s.port_code AND b.score_hour = s.score_hour - INTERVAL 1 HOUR
      AND b.congestion_score = s.congestion_score AND b.congestion_level = s.congestion_level
)
