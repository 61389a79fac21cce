-- The attempt in force for each list.
-- uses: list_completeness
SELECT source_id, mode, list_year, sex, age_cat, type, discipline, fetched_at, usable_rows,
       count(*) OVER list AS attempts,
       rank() OVER (list ORDER BY fetched_at DESC) - 1 AS newer_attempts
FROM list_completeness
WINDOW list AS (PARTITION BY source_id, mode, list_year, sex, age_cat, type, discipline)
QUALIFY fetched_at = max(fetched_at) FILTER (usable_rows > 0) OVER list
