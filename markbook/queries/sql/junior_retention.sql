-- How many of each intake of juniors are active in later seasons.
-- uses: valid_performances
WITH entrants AS (
    SELECT (competitor, dob) AS athlete, sex, season, min(season) OVER career AS cohort
    FROM valid_performances
    WINDOW career AS (PARTITION BY competitor, dob, sex)
    QUALIFY min(age_at_event) OVER career BETWEEN 10 AND 19
), sizes AS (
    SELECT cohort, sex, count(DISTINCT athlete) AS cohort_size FROM entrants GROUP BY ALL
)
SELECT cohort, sex, season - cohort AS years_after, cohort_size, count(DISTINCT athlete) AS active,
       active / cohort_size AS retention
FROM entrants JOIN sizes USING (cohort, sex)
GROUP BY cohort, sex, years_after, cohort_size
