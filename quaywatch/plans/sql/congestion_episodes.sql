-- Congested hours with the same number of calm hours before them form one episode.
-- uses: congestion_scores, logged_alerts
WITH marked AS (
    SELECT *, count(*) FILTER (congestion_score < 60) OVER (PARTITION BY port_code ORDER BY score_hour) AS calm_hours
    FROM congestion_scores
), found AS (
    SELECT port_code, min(score_hour) AS started_at, max(score_hour) + INTERVAL 1 HOUR AS ended_at, count(*) AS hours,
           max(congestion_score) AS peak_score,
           first(score_hour ORDER BY congestion_score DESC, score_hour) AS peak_hour,
           max(score_hour) = (SELECT max(score_hour) FROM congestion_scores) AS ongoing
    FROM marked WHERE congestion_score >= 60 GROUP BY port_code, calm_hours
)
SELECT *, (SELECT count(*) FROM logged_alerts a
           WHERE a.port_code = found.port_code AND triggered_at >= started_at AND triggered_at < ended_at)
             AS alerts_logged
FROM found
