-- Performances and athletes with all subtotals.
-- uses: valid_performances
SELECT season, sex, type, nat_full, count(*) AS performances, count(DISTINCT athlete) AS athletes,
       avg(result_score) AS mean_score, max(result_score) AS top_score
FROM (SELECT *, (competitor, dob, sex) AS athlete FROM valid_performances)
GROUP BY CUBE (season, sex, type, nat_full)
HAVING count(*) > 0
