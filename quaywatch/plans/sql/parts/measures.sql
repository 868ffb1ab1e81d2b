-- What each run measures for each port and hour. The arrival rate is rate_arrivals / rate_hours, before its floor.
-- uses: staged, visits
WITH grid AS (
    SELECT as_of, port_code, berth_count::INT AS berth_capacity,
           unnest(generate_series(opening, as_of, INTERVAL 1 HOUR)) AS score_hour
    FROM ports, (SELECT as_of, date_trunc('hour', min(event_timestamp)) AS opening FROM staged GROUP BY ALL)
), traffic AS (
    SELECT as_of, port_code, date_trunc('hour', event_timestamp) AS score_hour,
           count_if(event_type = 'ARRIVAL') AS came, count_if(event_type = 'DEPARTURE') AS went
    FROM staged GROUP BY ALL
), stays AS (
    SELECT as_of, port_code, date_trunc('hour', arrived_at) AS score_hour,
           count(*) AS n, sum(hundredths) AS total, max(hundredths) AS longest
    FROM (SELECT *, (coalesce(actual_duration_hrs, expected_duration_hrs) * 100)::BIGINT AS hundredths FROM visits)
    GROUP BY ALL
), rates AS (
    SELECT as_of, port_code, sum(came) AS rate_arrivals, count(*) AS rate_hours
    FROM traffic WHERE score_hour >= as_of - INTERVAL 168 HOUR GROUP BY ALL
), present AS (
    SELECT g.as_of, g.port_code, g.score_hour, count(*) AS vessels
    FROM grid g JOIN visits v USING (as_of, port_code)
    WHERE v.arrived_at - INTERVAL 1 HOUR <= g.score_hour AND g.score_hour < coalesce(v.departed_at, 'infinity')
    GROUP BY ALL
)
SELECT as_of, port_code, score_hour, berth_capacity, rate_arrivals, rate_hours,
       coalesce(vessels, 0) AS active_vessels,
       coalesce(came, 0)::BIGINT AS arrivals_count,
       coalesce(went, 0)::BIGINT AS departures_count,
       coalesce(sign(total) * ((2 * abs(total) + n) // (2 * n)), 0)::BIGINT * 0.01 AS avg_wait_hours,
       coalesce(longest, 0) * 0.01 AS max_wait_hours
FROM grid
LEFT JOIN present USING (as_of, port_code, score_hour)
LEFT JOIN traffic USING (as_of, port_code, score_hour)
LEFT JOIN stays USING (as_of, port_code, score_hour)
LEFT JOIN rates USING (as_of, port_code)
