-- The scores of each run. The three terms are put on one denominator, in 128-bit integers.
-- uses: score_inputs
WITH fractions AS (
    SELECT *,
           if(rate_arrivals > rate_hours, rate_arrivals, 1)::HUGEINT AS rate_top,
           if(rate_arrivals > rate_hours, rate_hours, 1)::HUGEINT AS rate_bottom,
           if(berth_capacity = 0, 1, abs(berth_capacity))::HUGEINT AS berths,
           if(berth_capacity = 0, 1, least(sign(berth_capacity) * active_vessels, berths)) AS filled,
           berths * 2400 * rate_top AS denominator,
           40 * filled * 2400 * rate_top AS fill_term,
           35 * least((avg_wait_hours * 100)::HUGEINT, 2400) * berths * rate_top AS wait_term,
           25 * least(arrivals_count * rate_bottom, rate_top) * berths * 2400 AS surge_term
    FROM score_inputs
), totals AS (
    SELECT *, fill_term + wait_term + surge_term AS total,
           (sign(total) * ((200 * abs(total) + denominator) // (2 * denominator)))::BIGINT * 0.01 AS unclamped_score
    FROM fractions
)
SELECT *,
       (nullif(sign(berth_capacity), 0) * ((20000 * active_vessels + berths) // (2 * berths)))::BIGINT * 0.01
           AS berth_utilisation_pct,
       greatest(unclamped_score, 0) AS congestion_score,
       ['LOW', 'LOW', 'MODERATE', 'HIGH', 'CRITICAL', 'CRITICAL'][floor(congestion_score)::INT // 20 + 1]
           AS congestion_level
FROM totals
