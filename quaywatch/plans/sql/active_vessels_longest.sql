-- uses: in_port
SELECT arrival_event_id, port_code, vessel_name, berth_id, cargo_type, hours_in_port,
       expected_duration_hrs::DOUBLE AS expected_duration_hrs, running_delay_hrs AS delay_hrs
FROM in_port ORDER BY arrived_at, arrival_event_id LIMIT 20
