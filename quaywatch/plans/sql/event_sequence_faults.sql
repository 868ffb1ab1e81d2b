-- uses: staged
SELECT event_id, imo_number, port_code, event_timestamp,
       CASE WHEN event_type = 'ARRIVAL' AND lead(event_type) OVER calls = 'ARRIVAL' THEN 'missing_departure'
            WHEN event_type = 'DEPARTURE' AND lag(event_type, 1, 'DEPARTURE') OVER calls = 'DEPARTURE'
                THEN 'missing_arrival' END AS fault,
       if(event_type = 'ARRIVAL', lead(event_id) OVER calls, lag(event_id) OVER calls) AS neighbour_event_id
FROM staged
WINDOW calls AS (PARTITION BY imo_number, port_code ORDER BY event_timestamp, event_type, event_id)
QUALIFY fault IS NOT NULL
