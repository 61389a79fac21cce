-- The lists that are due on 30 June 2026.
-- uses: expected_lists, list_completeness
SELECT e.source_id, e.mode, e.list_year, e.sex, e.age_cat, e.type, e.discipline,
       CASE WHEN e.mode = 'seasons' AND e.list_year = 2026 THEN 'current_year'
            WHEN count(fetched_at) = 0 THEN 'never_fetched'
            WHEN NOT bool_or(complete) THEN 'incomplete'
            WHEN NOT bool_or(complete AND if(e.mode = 'seasons', year(fetched_at) != e.list_year,
                                             fetched_at::DATE = DATE '2026-06-30')) THEN 'stale'
       END AS reason,
       max(fetched_at) AS last_fetched_at
FROM expected_lists e
LEFT JOIN list_completeness a
  ON a.source_id = e.source_id AND a.mode = e.mode AND a.list_year IS NOT DISTINCT FROM e.list_year
 AND a.sex = e.sex AND a.age_cat = e.age_cat AND a.type = e.type AND a.discipline = e.discipline
 AND fetched_at < DATE '2026-07-01'
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING reason IS NOT NULL
