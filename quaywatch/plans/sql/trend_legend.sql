-- uses: score_trend_24h
SELECT port_code, count(*) AS points, avg(congestion_score) AS mean_score, max(congestion_score) AS max_score,
       last(congestion_score ORDER BY score_hour) AS last_score
FROM score_trend_24h GROUP BY ALL
