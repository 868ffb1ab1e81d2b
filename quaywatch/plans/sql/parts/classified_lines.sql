-- Each feed line with its typed fields and, unless it brings a new event, the reason why not.
WITH messages AS (
    SELECT line_id, timezone('UTC', received_at) AS received_at, payload,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END::JSON AS m
    FROM event_feed
), fields AS (
    SELECT line_id, place, name, m ->> name AS text,
           coalesce(json_type(m, '$.' || name), 'NULL') AS kind,
           if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(text AS DECIMAL(38, 18)), NULL) AS number
    FROM messages, unnest([
        'event_id', 'vessel_name', 'imo_number', 'port_code', 'berth_id', 'event_type', 'cargo_type', 'shipping_line',
        'gross_tonnage', 'draft_meters', 'expected_duration_hrs', 'event_timestamp', 'source'
    ]) WITH ORDINALITY AS names(name, place)
    WHERE m IS NOT NULL
), faults AS (
    SELECT line_id, arg_min(name, place) AS field
    FROM fields
    WHERE CASE
        WHEN kind = 'NULL' THEN name IN ('shipping_line', 'source')
        WHEN name = 'berth_id' THEN number = round(number) AND number BETWEEN -32768 AND 32767
        WHEN name = 'gross_tonnage' THEN number = round(number) AND number BETWEEN 1 AND 2147483647
        WHEN name = 'draft_meters' THEN round(number, 1) BETWEEN 0.1 AND 999.9
        WHEN name = 'expected_duration_hrs' THEN round(number, 1) BETWEEN 0.1 AND 9999.9
        WHEN kind != 'VARCHAR' THEN false
        WHEN name = 'event_id' THEN try_cast(text AS UUID)::VARCHAR = lower(text)
        WHEN name = 'event_type' THEN text IN ('ARRIVAL', 'DEPARTURE')
        WHEN name = 'cargo_type' THEN text IN ('CONTAINER', 'RORO', 'BULK', 'TANKER', 'PASSENGER', 'GENERAL')
        WHEN name = 'event_timestamp' THEN
            regexp_full_match(text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
        ELSE length(text) <=
            MAP {'vessel_name': 120, 'imo_number': 20, 'port_code': 5, 'shipping_line': 80, 'source': 20}[name]
    END IS NOT TRUE
    GROUP BY line_id
)
SELECT *, lower(m ->> 'event_id') AS event_id,
       CASE WHEN m IS NULL THEN 'malformed'
            WHEN field IS NOT NULL THEN 'invalid'
            WHEN lower(m ->> 'event_id') IN (SELECT v.event_id FROM vessel_events v) THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY lower(m ->> 'event_id'), field ORDER BY received_at, line_id) > 1
                THEN 'repeated' END AS reason
FROM messages LEFT JOIN faults USING (line_id)
