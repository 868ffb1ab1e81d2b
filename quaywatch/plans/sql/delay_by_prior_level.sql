-- uses: vessel_turnaround, level_history
SELECT coalesce(congestion_level, 'UNKNOWN') AS prior_level, cargo_type, count(*) AS visits,
       count(*) FILTER (is_delayed) AS delayed_visits, 100 * avg(is_delayed::INT) AS delay_rate_pct,
       avg(delay_hrs) FILTER (is_delayed) AS avg_delay_hrs
FROM vessel_turnaround v
ASOF LEFT JOIN level_history h ON h.port_code = v.port_code AND v.arrived_at - INTERVAL 1 HOUR >= h.valid_from
WHERE actual_duration_hrs > 0 GROUP BY ALL
