-- uses: events_with_feed as raw_events, failed_model_tests, new_alerts
SELECT step, stage, status, row_count FROM (SELECT count(*) AS failed FROM failed_model_tests), LATERAL (VALUES
    (1, 'ingest', 'done', (SELECT count(*) FROM ingest_event_feed)),
    (2, 'staging', 'done', (SELECT count(*) FROM staged)),
    (3, 'turnaround', 'done', (SELECT count(*) FROM visits)),
    (4, 'scores', 'done', (SELECT count(*) FROM scores)),
    (5, 'tests', if(failed > 0, 'failed', 'done'), failed),
    (6, 'alerts', if(failed > 0, 'skipped', 'done'), if(failed > 0, 0, (SELECT count(*) FROM new_alerts)))
) AS stages(step, stage, status, row_count)
