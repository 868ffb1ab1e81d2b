-- An hour keeps the values of the first run that got past it; the last run keeps its own hour too.
-- uses: daily_runs as runs, scores
SELECT port_code, score_hour, berth_capacity, active_vessels, arrivals_count, departures_count,
       avg_wait_hours::DOUBLE AS avg_wait_hours, max_wait_hours::DOUBLE AS max_wait_hours,
       berth_utilisation_pct::DOUBLE AS berth_utilisation_pct, congestion_score::DOUBLE AS congestion_score,
       congestion_level, as_of AS computed_at
FROM scores s
WHERE score_hour >= coalesce((SELECT max(e.score_hour) FROM scores e WHERE e.as_of < s.as_of), score_hour)
QUALIFY row_number() OVER (PARTITION BY port_code, score_hour ORDER BY as_of DESC) = 1
