-- The rows of the yearly datasets.
-- uses: clean_performances
SELECT * EXCLUDE (source_id, mode)
FROM clean_performances
WHERE mode = 'seasons' AND list_year IS NOT NULL
