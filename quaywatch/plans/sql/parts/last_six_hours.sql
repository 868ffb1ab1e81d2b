-- The scores of the last six hours.
-- uses: congestion_scores as all_scores
SELECT * FROM all_scores QUALIFY dense_rank() OVER (ORDER BY score_hour DESC) <= 6
