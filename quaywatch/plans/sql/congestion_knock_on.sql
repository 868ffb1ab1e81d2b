-- uses: scores, legs, runs
WITH RECURSIVE sources AS (
    SELECT port_code, score_hour AS start FROM scores WHERE score_hour = date_trunc('hour', as_of) - INTERVAL 168 HOUR
    ORDER BY congestion_score DESC, port_code LIMIT 3
), calls AS (
    SELECT port_code, start, start AS called_at FROM sources
    UNION
    SELECT destination, start, arrived_at FROM calls JOIN legs ON origin = port_code AND left_at >= called_at
    WHERE arrived_at <= (SELECT as_of FROM runs)
)
SELECT port_code, min(called_at) AS reached_at, (epoch_us(reached_at) - epoch_us(start)) / 3600000000 AS hours_after,
       port_code IN (SELECT port_code FROM sources) AS is_source
FROM calls GROUP BY port_code, start
