-- uses: visits
SELECT arrival_event_id, vessel_name, port_code, cargo_type, round(actual_duration_hrs, 1)::DOUBLE AS actual_hrs,
       expected_duration_hrs::DOUBLE AS expected_hrs, round(v.delay_hrs, 1)::DOUBLE AS delay_hrs,
       arrived_at::DATE AS arrival_date
FROM visits v WHERE is_delayed AND arrived_at >= as_of - INTERVAL 168 HOUR
ORDER BY v.delay_hrs DESC, arrival_event_id LIMIT 15
