-- uses: legs
SELECT origin, destination, count(*) AS legs, count(DISTINCT imo_number) AS vessels,
       avg(epoch_us(arrived_at) - epoch_us(left_at)) / 3600000000 AS avg_transit_hrs
FROM legs GROUP BY ALL
