-- uses: usable
WITH sendings AS (
    SELECT DISTINCT event_id, ingested_at, event_timestamp,
           time_bucket(INTERVAL 15 MINUTE, ingested_at - INTERVAL 1 MICROSECOND) + INTERVAL 15 MINUTE AS run_time
    FROM usable
), newest AS (
    SELECT run_time, max(event_timestamp) AS newest_event FROM sendings GROUP BY ALL
), marks AS (
    SELECT run_time, (SELECT max(newest_event) FROM newest earlier WHERE earlier.run_time < n.run_time)
        AS high_water_mark
    FROM newest n
)
SELECT run_time, high_water_mark, count(*) AS passing_rows,
       count(*) FILTER (event_timestamp <= high_water_mark) AS missed_rows
FROM sendings JOIN marks USING (run_time) GROUP BY ALL
