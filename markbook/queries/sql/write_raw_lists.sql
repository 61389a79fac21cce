-- The manifest of the exported raw lists.
SELECT source_id, mode, list_year, sex, age_cat, type, discipline,
       mode || '/' || if(mode = 'seasons', list_year || '/', '') || sex AS folder,
       translate(if(mode = 'seasons', list_year || '_', '')
                 || type || '_' || discipline || '_' || age_cat || '.csv', ' /', '_-') AS file_name,
       count(*) AS row_count
FROM raw_performances
WHERE mode IN ('seasons', 'all-time') AND folder IS NOT NULL AND file_name IS NOT NULL
GROUP BY ALL
