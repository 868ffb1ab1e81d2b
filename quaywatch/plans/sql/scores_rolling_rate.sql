-- uses: rolling_measures as score_inputs, scores
SELECT port_code, score_hour, r.rate_top / r.rate_bottom AS rolling_rate,
       r.congestion_score::DOUBLE AS congestion_score,
       r.congestion_level, f.congestion_score::DOUBLE AS fixed_rate_score
FROM scores r JOIN scores f USING (port_code, score_hour)
WHERE r.is_rolling AND NOT f.is_rolling
