-- Stored rows before and after 2025 is rebuilt from the pages.
-- uses: stored_and_extracted, finished_years
SELECT source_id, mode, list_year,
       count(*) FILTER (NOT fresh) AS rows_before,
       count(*) FILTER (fresh = is_reset) AS rows_after,
       coalesce(mode = 'seasons' AND NOT is_reset AND finished, false) AS registered
FROM (SELECT *, mode = 'seasons' AND list_year IS NOT DISTINCT FROM 2025 AS is_reset
      FROM stored_and_extracted)
LEFT JOIN (SELECT list_year, true AS finished FROM finished_years) USING (list_year)
WHERE is_reset OR NOT fresh
GROUP BY ALL
