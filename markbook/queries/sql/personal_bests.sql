-- Each athlete's best mark and career totals per event.
-- uses: legal_performances
SELECT competitor, dob, sex, type, normalized_discipline, mark_numeric AS best_mark,
       date AS best_date, venue AS best_venue, age_at_event AS age_at_best,
       count(*) OVER career AS performances, count(DISTINCT season) OVER career AS seasons,
       min(date) OVER career AS first_date, max(date) OVER career AS last_date
FROM legal_performances
WINDOW career AS (PARTITION BY competitor, dob, sex, type, normalized_discipline)
QUALIFY row_number() OVER (career ORDER BY merit, date, venue NULLS LAST) = 1
