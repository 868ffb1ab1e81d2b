-- uses: staged
WITH followed AS (
    SELECT *, lead(event_type) OVER calls AS next_type,
           if(next_type = 'DEPARTURE', lead(event_timestamp) OVER calls, NULL) AS departed_at,
           epoch_us(departed_at) - epoch_us(event_timestamp) AS stay_us,
           stay_us - (expected_duration_hrs * 10)::BIGINT * 360000000 AS delay_us
    FROM staged
    WINDOW calls AS (PARTITION BY imo_number, port_code ORDER BY event_timestamp, event_type, event_id)
)
SELECT event_id AS arrival_event_id, imo_number, port_code,
       CASE WHEN next_type IS NULL THEN 'open' WHEN departed_at IS NULL THEN 'unmatched' ELSE 'closed' END AS status,
       event_timestamp AS arrived_at, departed_at, expected_duration_hrs::DOUBLE AS expected_duration_hrs,
       ((stay_us + 18000000) // 36000000) / 100 AS actual_duration_hrs,
       sign(delay_us) * ((abs(delay_us) + 18000000) // 36000000) / 100 AS delay_hrs,
       delay_us > 0 AS is_delayed
FROM followed WHERE event_type = 'ARRIVAL'
