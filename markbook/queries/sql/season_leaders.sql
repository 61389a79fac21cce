-- The leading mark of each season and event.
-- uses: clean_performances
SELECT season, sex, type, normalized_discipline, mark_numeric AS best_mark, date AS best_date,
       competitor, count(*) OVER event AS listings
FROM clean_performances
WHERE track_field != 'unknown' AND isfinite(mark_numeric) AND mark_numeric > 0
  AND coalesce(wind <= 2, true) AND competitor IS NOT NULL AND sex IS NOT NULL
  AND normalized_discipline IS NOT NULL AND date IS NOT NULL
WINDOW event AS (PARTITION BY season, sex, type, normalized_discipline)
QUALIFY row_number() OVER (
    event ORDER BY if(track_field = 'track', 1, -1) * mark_numeric, date, competitor) = 1
