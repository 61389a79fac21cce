-- Results added, removed and kept by each attempt.
-- uses: fetched_rows
WITH attempts AS (
    SELECT source_id, mode, list_year, sex, age_cat, type, discipline, fetched_at, list_no,
           list(DISTINCT to_json(
               [mark, wind, competitor, dob, nationality, position, venue, date, result_score]))
                   AS shown
    FROM fetched_rows
    GROUP BY ALL
), paired AS (
    SELECT *, lag(fetched_at) OVER list AS previous_fetched_at,
           coalesce(lag(shown) OVER list, []) AS shown_before
    FROM attempts
    WINDOW list AS (PARTITION BY list_no ORDER BY fetched_at)
)
SELECT * EXCLUDE (list_no, shown, shown_before, kept),
       len(shown) - kept AS added, len(shown_before) - kept AS removed, kept
FROM (SELECT *, len(list_intersect(shown, shown_before)) AS kept FROM paired)
