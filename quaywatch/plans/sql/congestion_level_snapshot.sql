-- uses: last_six_hours as congestion_scores, level_history
SELECT * FROM level_history
