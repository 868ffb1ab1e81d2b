-- uses: in_port
SELECT p.port_code, berth_count::INT AS berth_count, count(arrived_at) AS in_port,
       count(*) FILTER (elapsed_us > plan_us) AS overdue,
       count(*) FILTER ((plan_us - elapsed_us) / 3600000000 BETWEEN 0 AND 6) AS due_in_6h,
       count(*) FILTER ((plan_us - elapsed_us) / 3600000000 BETWEEN 0 AND 24) AS due_in_24h,
       min(arrived_at + to_microseconds(plan_us)) FILTER (elapsed_us <= plan_us) AS next_due_at
FROM ports p LEFT JOIN in_port v ON v.port_code = p.port_code AND elapsed_us >= 0
GROUP BY ALL
