-- uses: stg_vessel_events
SELECT * FROM stg_vessel_events
