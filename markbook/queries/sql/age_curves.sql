-- The distribution of athletes' best scores by event and age.
-- uses: valid_performances
SELECT sex, type, normalized_discipline, age_at_event, count(*) AS athletes, avg(score)
           AS mean_score,
       quantile_cont(score, 0.25) AS q1_score, quantile_cont(score, 0.5) AS median_score,
       quantile_cont(score, 0.75) AS q3_score
FROM (SELECT sex, type, normalized_discipline, age_at_event, competitor, dob, max(result_score)
    AS score
      FROM valid_performances
      WHERE result_score IS NOT NULL AND age_at_event BETWEEN 10 AND 100
      GROUP BY ALL)
GROUP BY ALL
