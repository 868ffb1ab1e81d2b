-- uses: historic_measures as score_inputs, congestion_scores
SELECT port_code, score_hour, berth_capacity, active_vessels, berth_utilisation_pct, congestion_score, congestion_level
FROM congestion_scores
