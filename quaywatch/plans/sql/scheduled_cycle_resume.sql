-- uses: events_with_feed as raw_events, failed_model_tests, new_alerts
SELECT port_code,
       (SELECT count(*) FROM raw_events t WHERE t.port_code = p.port_code) AS raw_rows,
       (SELECT count(*) FROM staged t WHERE t.port_code = p.port_code) AS staged_events,
       (SELECT count(*) FROM visits t WHERE t.port_code = p.port_code) AS visits,
       (SELECT count(*) FROM visits t WHERE t.port_code = p.port_code AND departed_at IS NULL) AS open_visits,
       (SELECT count(*) FROM scores t WHERE t.port_code = p.port_code) AS score_rows,
       (SELECT coalesce(sum(congestion_score), 0)::DOUBLE FROM scores t WHERE t.port_code = p.port_code) AS score_sum,
       (SELECT count(*) FROM alert_log t WHERE t.port_code = p.port_code)
           + (SELECT count(*) FROM new_alerts t WHERE t.port_code = p.port_code
               AND NOT EXISTS (FROM failed_model_tests))
           AS alerts
FROM ports p
