-- uses: staged, visits
SELECT model, port_code, count(*) AS row_count FROM (
    SELECT 'vessel_events' AS model, port_code FROM vessel_events
    UNION ALL SELECT 'stg_vessel_events', port_code FROM staged
    UNION ALL SELECT 'vessel_turnaround', port_code FROM visits
) ANTI JOIN ports USING (port_code)
WHERE port_code IS NOT NULL GROUP BY ALL
