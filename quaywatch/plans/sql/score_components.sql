-- uses: scores
SELECT port_code, score_hour, rate_top / rate_bottom AS avg_rate, filled / berths AS c_berth_fill,
       least(avg_wait_hours::DOUBLE / 24, 1) AS c_wait, least(arrivals_count / avg_rate, 1) AS c_surge,
       CASE greatest(fill_term, wait_term, surge_term, 0)
           WHEN 0 THEN 'none' WHEN fill_term THEN 'berth_fill' WHEN wait_term THEN 'wait'
               ELSE 'surge' END AS main_driver,
       congestion_score::DOUBLE AS congestion_score
FROM scores
