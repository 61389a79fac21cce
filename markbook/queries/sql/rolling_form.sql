-- The mean of the five best scores of the past year, on each competition day.
-- uses: valid_performances
SELECT DISTINCT competitor, dob, sex, type, normalized_discipline, date,
       count(*) OVER past_year AS results,
       list_avg(list_reverse_sort(list(result_score) OVER past_year)[:5]) AS form_score
FROM valid_performances
WHERE result_score IS NOT NULL
WINDOW past_year AS (PARTITION BY competitor, dob, sex, type, normalized_discipline ORDER BY date
                     RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW)
