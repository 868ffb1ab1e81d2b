WITH sendings AS (
    SELECT DISTINCT event_id, source, epoch_us(ingested_at) AS sent_us,
           COLUMNS(* EXCLUDE (event_id, source, ingested_at))::VARCHAR
    FROM vessel_events
), changes AS (
    SELECT source, column_name, (sent_us - lag(sent_us) OVER history) / 3600000000 AS after_hrs
    FROM sendings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (event_id, source, sent_us))))
    WINDOW history AS (PARTITION BY event_id, column_name ORDER BY sent_us)
    QUALIFY after_hrs IS NOT NULL AND value IS DISTINCT FROM lag(value) OVER history
)
SELECT source, column_name, count(*) AS corrections, avg(after_hrs) AS avg_after_hrs, max(after_hrs) AS max_after_hrs
FROM changes GROUP BY ALL
