-- uses: scores
SELECT port_name, ((sum(congestion_score) * 200)::BIGINT + count(*)) // (2 * count(*)) / 100 AS avg_score_7d,
       max(congestion_score)::DOUBLE AS peak_score_7d
FROM scores JOIN ports USING (port_code) WHERE score_hour >= as_of - INTERVAL 168 HOUR GROUP BY ALL
