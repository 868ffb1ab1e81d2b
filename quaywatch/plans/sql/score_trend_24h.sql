-- uses: scores
SELECT score_hour, port_code, congestion_score::DOUBLE AS congestion_score
FROM scores WHERE score_hour >= as_of - INTERVAL 24 HOUR
