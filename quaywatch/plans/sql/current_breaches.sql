-- uses: scores
SELECT port_code, port_name, 'CONGESTION_' || congestion_level AS alert_type,
       congestion_score::DOUBLE AS congestion_score, berth_utilisation_pct::DOUBLE AS berth_utilisation_pct,
       avg_wait_hours::DOUBLE AS avg_wait_hours
FROM scores JOIN ports USING (port_code) WHERE score_hour = date_trunc('hour', as_of) AND congestion_score >= 75
