-- uses: voyage_lanes
WITH RECURSIVE links AS (
    SELECT origin, destination, l.legs / sum(l.legs) OVER (PARTITION BY origin) AS share FROM voyage_lanes l
), steps AS (
    SELECT 0 AS step, port_code, count(*) OVER () AS n, 1 / n AS importance FROM ports
    UNION ALL
    SELECT step + 1, port_code, n, 0.15 / n + 0.85 * (
        (SELECT coalesce(sum(o.importance * share), 0) FROM steps o JOIN links ON origin = o.port_code
         WHERE destination = s.port_code)
        + (SELECT coalesce(sum(o.importance), 0) FROM steps o ANTI JOIN links ON origin = o.port_code) / n
    )
    FROM steps s WHERE step < 20
)
SELECT port_code, importance,
       (SELECT coalesce(sum(l.legs), 0)::BIGINT FROM voyage_lanes l WHERE destination = port_code) AS inbound_legs
FROM steps WHERE step = 20
