-- The open visits, measured at the run's time.
-- uses: visits
SELECT *,
       epoch_us(as_of) - epoch_us(arrived_at) AS elapsed_us,
       sign(elapsed_us) * ((abs(elapsed_us) + 180000000) // 360000000) / 10 AS hours_in_port,
       sign(elapsed_us - plan_us) * ((abs(elapsed_us - plan_us) + 180000000) // 360000000) / 10 AS running_delay_hrs
FROM visits WHERE departed_at IS NULL
