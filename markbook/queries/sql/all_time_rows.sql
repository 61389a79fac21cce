-- The rows of the all-time dataset.
-- uses: clean_performances
SELECT DISTINCT * EXCLUDE (source_id, mode, list_year) FROM clean_performances
           WHERE mode = 'all-time'
