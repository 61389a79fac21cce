-- All women's individual rows.
-- uses: clean_performances
SELECT * EXCLUDE (source_id)
FROM clean_performances
WHERE sex = 'female' AND type IS DISTINCT FROM 'relays'
