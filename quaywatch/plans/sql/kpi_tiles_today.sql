-- uses: raw_events, visits, scores
WITH closed_today AS (SELECT * FROM visits WHERE arrived_at >= as_of::DATE AND departed_at IS NOT NULL),
figures AS (
    SELECT (SELECT ((sum(congestion_score) * 100)::BIGINT + 5 * count(*)) // (10 * count(*)) / 10
            FROM scores WHERE score_hour >= as_of::DATE) AS avg_congestion_score,
           (SELECT count(*) FROM raw_events, runs WHERE event_timestamp >= as_of::DATE) AS total_movements,
           (SELECT ((sum(delay_hrs) * 200)::BIGINT + count(*)) // (2 * count(*)) / 100
            FROM closed_today WHERE is_delayed) AS avg_delay_hrs,
           (SELECT (2000 * sum(is_delayed::INT) + count(*)) // (2 * count(*)) / 10 FROM closed_today) AS delay_rate_pct
)
SELECT *,
       CASE WHEN avg_congestion_score >= 70 THEN 'red' WHEN avg_congestion_score >= 40 THEN 'yellow' ELSE 'green' END
           AS score_band,
       CASE WHEN delay_rate_pct >= 60 THEN 'red' WHEN delay_rate_pct >= 30 THEN 'yellow' ELSE 'green' END AS delay_band
FROM figures
