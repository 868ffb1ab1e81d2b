-- uses: congestion_scores
SELECT threshold::INT AS threshold, count(s.port_code) AS breach_hours, count(DISTINCT s.port_code) AS ports_affected,
       count(s.port_code) FILTER (coalesce(b.congestion_score, -1) < threshold) AS onsets,
       100 * breach_hours / (SELECT nullif(count(*), 0) FROM congestion_scores) AS breach_pct
FROM generate_series(50, 100, 5) AS thresholds(threshold)
LEFT JOIN congestion_scores s ON s.congestion_score >= threshold
LEFT JOIN congestion_scores b ON b.port_code = s.port_code AND b.score_hour = s.score_hour - INTERVAL 1 HOUR
GROUP BY threshold
