-- uses: raw_events, runs
SELECT strftime(event_timestamp, '%H:00') AS hour_of_day,
       count(*) FILTER (event_type = 'ARRIVAL') AS arrivals, count(*) FILTER (event_type = 'DEPARTURE') AS departures
FROM raw_events, runs WHERE event_timestamp >= as_of::DATE GROUP BY ALL
