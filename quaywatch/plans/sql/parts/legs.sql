-- Each departure from a known port that is directly followed by an arrival at another.
-- uses: staged
SELECT imo_number, port_code AS origin, lead(port_code) OVER voyage AS destination,
       event_timestamp AS left_at, lead(event_timestamp) OVER voyage AS arrived_at
FROM staged
WHERE imo_number != 'IMO0000000'
WINDOW voyage AS (PARTITION BY imo_number ORDER BY event_timestamp, event_type, event_id)
QUALIFY event_type = 'DEPARTURE' AND lead(event_type) OVER voyage = 'ARRIVAL' AND origin != destination
    AND list_has_all((SELECT list(port_code) FROM ports), [origin, destination])
