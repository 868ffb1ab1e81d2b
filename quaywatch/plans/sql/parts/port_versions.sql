-- Every version of every port: its seed row and its valid updates.
SELECT * REPLACE (timezone('UTC', updated_at) AS updated_at) FROM (
    SELECT NULL::BIGINT AS update_id, * FROM ports
    UNION
    SELECT * FROM port_updates
    WHERE is_active IS NOT NULL AND updated_at IS NOT NULL AND berth_count > 0
      AND length(port_code) <= 5 AND length(port_name) <= 120
      AND length(coalesce(operator, '')) <= 120 AND length(coalesce(region, '')) <= 80
)
