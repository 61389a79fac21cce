-- The backfill queue after all pages up to 30 June 2026 were worked through.
-- uses: open_seasons, discipline_catalog, list_completeness
WITH attempts AS (
    SELECT *, min(fetched_at) FILTER (complete) OVER (
        PARTITION BY source_id, list_year, sex, age_cat, type, discipline) AS settled_at
    FROM list_completeness
    WHERE mode = 'seasons' AND fetched_at < DATE '2026-07-01' AND year(fetched_at) != list_year
), queue AS (
    SELECT source_id, list_year, sex, age_cat, type, discipline, settled_at,
           count(fetched_at) FILTER (settled_at IS NULL OR fetched_at <= settled_at) AS tries,
           coalesce(max(usable_rows) FILTER (fetched_at = settled_at), 0) AS row_count
    FROM (SELECT * FROM open_seasons, discipline_catalog WHERE NOT is_current)
    LEFT JOIN attempts USING (source_id, list_year, sex, age_cat, type, discipline)
    GROUP BY ALL
)
SELECT source_id, list_year, sex, age_cat, type, discipline,
       CASE WHEN settled_at IS NULL THEN 'pending' WHEN row_count = 0 THEN 'empty'
           ELSE 'written' END AS status,
       settled_at, tries, row_count,
       bool_and(settled_at IS NOT NULL) OVER (PARTITION BY source_id, list_year) AS season_done
FROM queue
