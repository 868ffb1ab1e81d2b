-- uses: events_with_feed as raw_events, staged_at_known_ports as staged, kept_visits as visits, new_alerts
SELECT port_code,
       (SELECT count(*) FROM visits t WHERE t.port_code = s.port_code) AS kept_visits,
       (SELECT count(*) FROM all_visits t WHERE t.port_code = s.port_code AND actual_duration_hrs <= 0)
           AS quarantined_visits,
       (SELECT sum(t.congestion_score)::DOUBLE FROM scores t WHERE t.port_code = s.port_code) AS score_sum,
       congestion_score::DOUBLE AS congestion_score,
       (SELECT alert_type FROM new_alerts t WHERE t.port_code = s.port_code) AS alert_type
FROM scores s WHERE score_hour = date_trunc('hour', as_of)
