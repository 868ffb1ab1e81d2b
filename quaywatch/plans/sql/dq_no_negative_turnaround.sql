-- uses: vessel_turnaround
SELECT arrival_event_id, imo_number, port_code, visit_rank, arrived_at, departed_at, actual_duration_hrs
FROM vessel_turnaround WHERE actual_duration_hrs <= 0
