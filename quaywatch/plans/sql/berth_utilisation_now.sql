-- uses: scores
SELECT port_code, port_name, berth_utilisation_pct::DOUBLE AS berth_utilisation_pct,
       CASE WHEN berth_utilisation_pct >= 90 THEN 'red' WHEN berth_utilisation_pct >= 70 THEN 'yellow'
           ELSE 'green' END AS band
FROM scores JOIN ports USING (port_code) WHERE score_hour = date_trunc('hour', as_of)
