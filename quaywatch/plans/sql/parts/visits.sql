-- The visits as each run sees them: an arrival takes the time of the departure with the same number.
-- uses: staged
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY as_of, imo_number, port_code, event_type ORDER BY event_timestamp, event_id)
                  AS visit_rank
    FROM staged
), matched AS (
    SELECT *, lead(event_timestamp) OVER (PARTITION BY as_of, imo_number, port_code, visit_rank ORDER BY event_type)
                  AS departed_at
    FROM numbered
)
SELECT as_of, event_id AS arrival_event_id, imo_number, port_code, visit_rank, vessel_name, berth_id::INT AS berth_id,
       cargo_type, shipping_line, expected_duration_hrs, event_date, event_timestamp AS arrived_at, departed_at,
       (expected_duration_hrs * 10)::BIGINT * 360000000 AS plan_us,
       epoch_us(departed_at) - epoch_us(arrived_at) AS stay_us,
       sign(stay_us) * ((abs(stay_us) + 18000000) // 36000000) * 0.01 AS actual_duration_hrs,
       sign(stay_us - plan_us) * ((abs(stay_us - plan_us) + 18000000) // 36000000) * 0.01 AS delay_hrs,
       stay_us > plan_us AS is_delayed
FROM matched WHERE event_type = 'ARRIVAL'
