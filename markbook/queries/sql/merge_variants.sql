-- The lists and slugs merged into each discipline group.
-- uses: clean_performances
SELECT mode, list_year, sex, type, normalized_discipline,
       if(mode = 'seasons', list_year || '_', '')
           || sex || '_' || type || '_' || normalized_discipline || '.csv' AS file_name,
       coalesce(string_agg(DISTINCT discipline, ',' ORDER BY discipline), '') AS slugs,
       count(DISTINCT (source_id, discipline, age_cat)) AS list_count,
       count(*) AS row_count
FROM clean_performances
GROUP BY ALL
