-- uses: visits
SELECT arrival_event_id, imo_number, port_code, visit_rank, vessel_name, berth_id, cargo_type, shipping_line,
       arrived_at, departed_at, expected_duration_hrs::DOUBLE AS expected_duration_hrs,
       actual_duration_hrs::DOUBLE AS actual_duration_hrs, delay_hrs::DOUBLE AS delay_hrs, is_delayed
FROM visits
