-- uses: scores
WITH hours AS (
    SELECT s.*, coalesce(region, 'UNKNOWN') AS region, date_trunc('week', score_hour)::DATE AS week_start,
           sum(congestion_score) OVER (PARTITION BY port_code, date_trunc('week', score_hour)) AS port_total
    FROM scores s JOIN ports USING (port_code)
)
SELECT region, week_start, count(*) AS port_hours, count(*) FILTER (congestion_level = 'CRITICAL') AS critical_hours,
       sum(congestion_score * berth_capacity)::DOUBLE / nullif(sum(berth_capacity), 0) AS weighted_score,
       lag(weighted_score) OVER (PARTITION BY region ORDER BY week_start) AS previous_weighted_score,
       first(port_code ORDER BY port_total DESC, port_code) AS worst_port_code
FROM hours GROUP BY region, week_start
