-- By default, scores come from the measures as they are.
-- uses: measures
SELECT * FROM measures
