-- uses: daily_runs as runs, scores, scores_incremental
SELECT port_code, score_hour, held.active_vessels AS old_active_vessels, fresh.active_vessels AS new_active_vessels,
       held.congestion_score AS old_score, fresh.congestion_score::DOUBLE AS new_score,
       held.congestion_level AS old_level, fresh.congestion_level AS new_level
FROM scores fresh LEFT JOIN scores_incremental held USING (port_code, score_hour)
WHERE as_of = (SELECT max(as_of) FROM runs) AND score_hour >= as_of::DATE - 6
  AND (old_active_vessels IS DISTINCT FROM new_active_vessels OR old_score IS DISTINCT FROM new_score)
