-- uses: usable
SELECT DISTINCT ON (imo_number) imo_number, vessel_name, port_code, berth_id::INT AS berth_id,
       event_timestamp AS last_event_at, event_type = 'ARRIVAL' AS in_port,
       if(in_port, event_timestamp + to_minutes((expected_duration_hrs * 60)::BIGINT), NULL) AS due_at
FROM usable WHERE imo_number != 'IMO0000000'
ORDER BY event_timestamp DESC, in_port, ingested_at DESC, event_id DESC
