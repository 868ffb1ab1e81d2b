-- uses: scores
SELECT port_code, congestion_score::DOUBLE AS congestion_score, congestion_level,
       MAP {'LOW': 'green', 'MODERATE': 'yellow', 'HIGH': 'orange', 'CRITICAL': 'red'}[congestion_level] AS band
FROM scores WHERE score_hour = date_trunc('hour', as_of)
