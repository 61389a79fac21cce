-- The days on which each event's best mark improved.
-- uses: legal_performances
WITH records AS (
    SELECT *
    FROM legal_performances
    QUALIFY merit < coalesce(min(merit) OVER (
        PARTITION BY sex, type, normalized_discipline ORDER BY date, merit, competitor
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf')
)
SELECT sex, type, normalized_discipline, date, mark_numeric AS record_mark, competitor,
       lag(mark_numeric) OVER event AS previous_mark,
       (lead(date) OVER event - date)::INTEGER AS days_stood
FROM records
WINDOW event AS (PARTITION BY sex, type, normalized_discipline ORDER BY date)
