-- The runs of consecutive days at each venue.
-- uses: valid_performances
SELECT venue, min(date) AS first_date, max(date) AS last_date, count(*) AS performances,
       count(DISTINCT (competitor, dob, sex)) AS athletes,
       count(DISTINCT (sex, type, normalized_discipline)) AS events,
       count(DISTINCT nullif(nat_full, 'Unknown')) AS countries,
       list_sum(max(result_score, 10))::BIGINT AS strength
FROM (SELECT *, date - (dense_rank() OVER (PARTITION BY venue ORDER BY date))::INTEGER AS run
      FROM valid_performances
      WHERE venue IS NOT NULL)
GROUP BY venue, run
