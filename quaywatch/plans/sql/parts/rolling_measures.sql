-- The measures, with each hour's rate taken from the week that ends with it.
-- uses: measures
SELECT * REPLACE (sum(arrivals_count) OVER week AS rate_arrivals,
                  count_if(arrivals_count + departures_count > 0) OVER week AS rate_hours), true AS is_rolling
FROM measures
WINDOW week AS (PARTITION BY port_code ORDER BY score_hour ROWS 167 PRECEDING)
UNION ALL
SELECT *, false FROM measures
