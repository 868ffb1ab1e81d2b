-- uses: congestion_scores, visits, logged_alerts
WITH days AS (
    SELECT port_code, timezone('Asia/Manila', timezone('UTC', score_hour))::DATE AS local_date, count(*) AS score_hours,
           sum(arrivals_count)::BIGINT AS arrivals, sum(departures_count)::BIGINT AS departures,
           avg(congestion_score) AS avg_score, max(congestion_score) AS peak_score,
           count(*) FILTER (congestion_score >= 75) AS breach_hours
    FROM congestion_scores GROUP BY ALL
)
SELECT *,
       (SELECT count(DISTINCT imo_number) FROM visits v WHERE v.port_code = d.port_code AND event_date = local_date)
           AS vessels,
       (SELECT count(*) FROM visits v WHERE v.port_code = d.port_code AND event_date = local_date AND is_delayed)
           AS delayed_visits,
       (SELECT count(*) FROM logged_alerts a
        WHERE a.port_code = d.port_code AND timezone('Asia/Manila', timezone('UTC', triggered_at))::DATE = local_date)
           AS alerts
FROM days d
