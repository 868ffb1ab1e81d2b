-- uses: events_with_feed as raw_events, new_alerts, live_event_feed, current_scores
SELECT port_code,
       (SELECT count(*) FROM raw_events t WHERE t.port_code = p.port_code) AS raw_rows,
       (SELECT count(*) FROM staged t WHERE t.port_code = p.port_code) AS staged_events,
       (SELECT count(*) FROM visits t WHERE t.port_code = p.port_code) AS visits,
       (SELECT count(*) FROM visits t WHERE t.port_code = p.port_code AND departed_at IS NULL) AS open_visits,
       (SELECT coalesce(sum(congestion_score), 0)::DOUBLE FROM scores t WHERE t.port_code = p.port_code) AS score_sum,
       (SELECT count(*) FROM live_event_feed t WHERE t.port_code = p.port_code) AS live_feed_rows,
       (SELECT congestion_score FROM current_scores t WHERE t.port_code = p.port_code) AS current_score,
       (SELECT alert_type FROM new_alerts t WHERE t.port_code = p.port_code) AS alert_type
FROM ports p
