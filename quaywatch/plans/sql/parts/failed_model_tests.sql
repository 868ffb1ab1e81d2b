-- The failed tests of the three models.
-- uses: dq_report
SELECT * FROM dq_report WHERE NOT passed AND model NOT IN ('vessel_events', 'ports')
