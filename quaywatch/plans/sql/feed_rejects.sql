-- uses: classified_lines
SELECT line_id, received_at, reason, field, payload FROM classified_lines WHERE reason IS NOT NULL
