-- uses: visits
SELECT v.arrival_event_id, port_code, berth_id, v.imo_number, v.arrived_at,
       count(*) AS occupants, max(o.departed_at) AS berth_free_at
FROM visits v JOIN visits o USING (port_code, berth_id)
WHERE v.departed_at > v.arrived_at AND o.arrival_event_id != v.arrival_event_id
  AND o.arrived_at <= v.arrived_at AND o.departed_at > v.arrived_at
GROUP BY ALL
