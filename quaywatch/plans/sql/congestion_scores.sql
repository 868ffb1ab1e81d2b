-- uses: scores
SELECT port_code, score_hour, berth_capacity, active_vessels, arrivals_count, departures_count,
       avg_wait_hours::DOUBLE AS avg_wait_hours, max_wait_hours::DOUBLE AS max_wait_hours,
       berth_utilisation_pct::DOUBLE AS berth_utilisation_pct, congestion_score::DOUBLE AS congestion_score,
       congestion_level
FROM scores
