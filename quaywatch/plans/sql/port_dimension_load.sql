-- uses: port_versions
SELECT port_code, port_name, region, berth_count::INT AS berth_count, operator,
       latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, is_active, updated_at,
       CASE WHEN update_id IS NULL THEN 'seed'
            WHEN port_code IN (SELECT port_code FROM ports) THEN 'updated' ELSE 'added' END AS origin
FROM port_versions
QUALIFY row_number() OVER (PARTITION BY port_code ORDER BY updated_at DESC, update_id DESC NULLS LAST) = 1
