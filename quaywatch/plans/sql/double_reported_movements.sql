-- uses: staged
SELECT event_id, imo_number, port_code, event_type, event_timestamp, lag(event_id) OVER alike AS earlier_event_id,
       (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER alike)) / 1e6 AS gap_s
FROM staged
WINDOW alike AS (PARTITION BY imo_number, port_code, event_type ORDER BY event_timestamp, event_id)
QUALIFY gap_s <= 900
