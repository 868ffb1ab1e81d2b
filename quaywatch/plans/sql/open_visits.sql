-- uses: in_port, staged
SELECT arrival_event_id, imo_number, port_code, arrived_at, expected_duration_hrs::DOUBLE AS expected_duration_hrs,
       hours_in_port, running_delay_hrs, elapsed_us > plan_us AS is_overdue,
       EXISTS (FROM staged e WHERE e.imo_number = v.imo_number AND e.port_code != v.port_code
                               AND e.event_timestamp > v.arrived_at) AS seen_elsewhere
FROM in_port v
