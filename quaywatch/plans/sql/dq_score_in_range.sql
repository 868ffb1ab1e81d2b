-- uses: scores
SELECT port_code, score_hour, active_vessels, arrivals_count, avg_wait_hours::DOUBLE AS avg_wait_hours,
       unclamped_score::DOUBLE AS unclamped_score
FROM scores WHERE unclamped_score NOT BETWEEN 0 AND 100
