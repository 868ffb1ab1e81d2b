-- uses: vessel_turnaround
SELECT breakdown, if(breakdown LIKE 'line%', shipping_line, NULL) AS shipping_line,
       if(breakdown LIKE '%cargo', cargo_type, NULL) AS cargo_type,
       count(*) AS visits, count(*) FILTER (is_delayed) AS delayed_visits, 100 * avg(is_delayed::INT) AS delay_rate_pct,
       avg(actual_duration_hrs) AS avg_stay_hrs, avg(delay_hrs) FILTER (is_delayed) AS avg_delay_hrs
FROM vessel_turnaround, unnest(['line_cargo', 'line', 'cargo', 'all']) AS breakdowns(breakdown)
WHERE actual_duration_hrs > 0 GROUP BY 1, 2, 3
