-- The visits that stay out of quarantine.
-- uses: visits as all_visits
SELECT * FROM all_visits WHERE departed_at IS NULL OR actual_duration_hrs > 0
