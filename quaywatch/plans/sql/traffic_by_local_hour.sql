-- uses: staged
SELECT port_code, event_hour::INT AS event_hour, event_hour BETWEEN 6 AND 20 AS is_peak_hour,
       count(*) FILTER (event_type = 'ARRIVAL') AS arrivals, count(*) FILTER (event_type = 'DEPARTURE') AS departures,
       coalesce(sum(gross_tonnage) FILTER (event_type = 'ARRIVAL'), 0)::BIGINT AS arriving_tonnage,
       100 * arrivals / nullif(sum(arrivals) OVER (PARTITION BY port_code), 0) AS arrival_share_pct
FROM (FROM ports, range(24) AS hours(event_hour)) LEFT JOIN staged USING (port_code, event_hour)
GROUP BY port_code, event_hour
