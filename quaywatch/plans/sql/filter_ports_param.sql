-- uses: score_trend_24h
SELECT selection, port_code, score_hour, congestion_score
FROM score_trend_24h, unnest(['all', 'picked']) AS selections(selection)
WHERE selection = 'all' OR port_code IN ('VRAX', 'ZZZZZ', (SELECT min(port_code) FROM ports))
