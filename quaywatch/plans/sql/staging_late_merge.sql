-- uses: stg_vessel_events, staged_by_mark
SELECT complete.*, if(held.event_id IS NULL, 'insert', 'replace') AS action, held.ingested_at AS replaced_ingested_at
FROM stg_vessel_events complete LEFT JOIN staged_by_mark held ON complete.event_id = held.event_id
WHERE complete.ingested_at IS DISTINCT FROM held.ingested_at
