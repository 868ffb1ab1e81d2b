-- The measures, with the capacity that the port had at the start of each hour.
-- uses: measures, port_versions
SELECT * REPLACE (coalesce((
    SELECT berth_count FROM port_versions v
    WHERE v.port_code = m.port_code AND v.updated_at <= m.score_hour
    ORDER BY updated_at DESC, update_id DESC NULLS LAST LIMIT 1
), berth_capacity) AS berth_capacity)
FROM measures m
