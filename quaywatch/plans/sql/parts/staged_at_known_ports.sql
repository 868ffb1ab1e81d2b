-- The staged events that stay out of quarantine.
-- uses: staged as all_staged
SELECT * FROM all_staged SEMI JOIN ports USING (port_code)
