-- The number in port can rise only at an arrival, so a day peaks at midnight or at one of its arrivals.
-- uses: visits, scores
WITH days AS (
    SELECT DISTINCT port_code, score_hour::DATE AS utc_date, berth_capacity FROM scores
), instants AS (
    SELECT port_code, utc_date::TIMESTAMP AS instant FROM days
    UNION
    SELECT port_code, arrived_at FROM visits WHERE arrived_at <= as_of
), counted AS (
    SELECT i.port_code, instant, instant::DATE AS utc_date, count(arrived_at) AS vessels
    FROM instants i
    LEFT JOIN visits v ON v.port_code = i.port_code AND arrived_at <= instant
        AND instant < coalesce(departed_at, 'infinity')
    GROUP BY ALL
)
SELECT port_code, utc_date, max(vessels) AS peak_vessels, first(instant ORDER BY vessels DESC, instant) AS peak_at,
       max(vessels) > berth_capacity AS over_capacity
FROM days JOIN counted USING (port_code, utc_date) GROUP BY port_code, utc_date, berth_capacity
