-- uses: usable
SELECT port_code, date_trunc('hour', event_timestamp) AS event_hour_start,
       count(*) FILTER (event_type = 'ARRIVAL') AS arrivals, count(*) FILTER (event_type = 'DEPARTURE') AS departures
FROM (SELECT DISTINCT event_id, port_code, event_type, event_timestamp FROM usable) GROUP BY ALL
