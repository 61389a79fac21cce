-- How far each season has been fetched by 30 June 2026.
-- uses: list_completeness, discipline_catalog
SELECT *, done = expected AND list_year != 2026 AS completed
FROM (
    SELECT source_id, list_year, (SELECT count(*) FROM discipline_catalog) AS expected,
           count(DISTINCT (sex, age_cat, type, discipline))
               FILTER (offered AND complete AND year(fetched_at) != list_year) AS done
    FROM list_completeness
    LEFT JOIN (SELECT *, true AS offered FROM discipline_catalog)
        USING (sex, age_cat, type, discipline)
    WHERE mode = 'seasons' AND list_year IS NOT NULL AND fetched_at < DATE '2026-07-01'
    GROUP BY source_id, list_year)
