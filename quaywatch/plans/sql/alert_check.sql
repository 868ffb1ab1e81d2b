-- uses: new_alerts
WITH shown AS (
    SELECT *, list_transform([congestion_score, berth_utilisation_pct, avg_wait_hours],
                             lambda x: coalesce(printf('%.1f', round_even((x * 10)::DOUBLE, 0) / 10), 'n/a')) AS figures
    FROM new_alerts JOIN ports USING (port_code)
)
SELECT md5(concat_ws('|', 'alert', epoch_us(score_hour), alert_type, port_code))::UUID::VARCHAR AS alert_id,
       port_code, alert_type, congestion_score::DOUBLE AS congestion_score, 75::DOUBLE AS threshold_value,
       concat_ws(chr(10),
           format('{} PORT CONGESTION ALERT — {} ({})', if(congestion_level = 'HIGH', '🟠', '🔴'), port_name, port_code),
           format('Level: {} | Score: {}/100', congestion_level, figures[1]),
           format('Berth utilisation: {}% ({}/{} berths)', figures[2], active_vessels, berth_capacity),
           format('Avg wait time: {} hrs', figures[3]),
           'Threshold: 75.0') AS message,
       false AS notified, as_of AS triggered_at
FROM shown
