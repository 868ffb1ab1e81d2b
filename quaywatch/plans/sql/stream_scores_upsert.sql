-- uses: congestion_scores
SELECT * FROM congestion_scores
