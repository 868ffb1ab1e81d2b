-- uses: voyage_lanes
WITH RECURSIVE mutual AS (
    SELECT here, there, sum(n) AS n, sum(sum(n)) OVER (PARTITION BY here) AS traffic_here,
           sum(sum(n)) OVER (PARTITION BY there) AS traffic_there
    FROM (SELECT origin, destination, l.legs FROM voyage_lanes l
          UNION ALL SELECT destination, origin, l.legs FROM voyage_lanes l) AS ends(here, there, n)
    GROUP BY here, there
), reachable AS (
    SELECT port_code, port_code AS member FROM ports
    UNION
    SELECT port_code, there FROM reachable JOIN mutual ON here = member
        AND 10 * n >= greatest(traffic_here, traffic_there)
)
SELECT r.port_code, min(member) AS group_id, count(*) AS group_size, sum(berth_count)::BIGINT AS group_berths
FROM reachable r JOIN ports ON ports.port_code = member GROUP BY r.port_code
