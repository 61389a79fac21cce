-- Whether each all-time result appears on the season lists.
-- uses: clean_performances
WITH used AS (
    SELECT *, to_json((sex, normalized_discipline)) AS event,
           to_json((competitor, sex, normalized_discipline, date, mark_numeric)) AS result
    FROM clean_performances
    WHERE competitor IS NOT NULL AND date IS NOT NULL AND isfinite(mark_numeric)
), yearly AS (
    SELECT * FROM used WHERE mode = 'seasons'
)
SELECT DISTINCT source_id, competitor, sex, normalized_discipline, date, mark_numeric,
       CASE WHEN EXISTS (FROM yearly y WHERE y.result = a.result AND y.source_id = a.source_id)
           THEN 'found'
            WHEN EXISTS (FROM yearly y WHERE y.result = a.result) THEN 'other_source'
            WHEN EXISTS (FROM yearly y WHERE y.source_id = a.source_id AND y.event = a.event
                                         AND y.list_year = a.season) THEN 'missing'
            ELSE 'not_covered' END AS status
FROM used a
WHERE mode = 'all-time'
