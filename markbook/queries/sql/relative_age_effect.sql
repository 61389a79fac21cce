-- The athletes of each year group by the quarter of their birth.
-- uses: valid_performances
WITH bests AS (
    SELECT sex, type, (season - year(dob))::INTEGER AS age, competitor, dob,
           max(result_score) AS best_score
    FROM valid_performances
    WHERE dob IS NOT NULL
    GROUP BY ALL
)
SELECT sex, type, age, birth_quarter, count(*) FILTER (quarter(dob) = birth_quarter) AS athletes,
       athletes / count(*) AS share, share / (days::DOUBLE / 365.25) AS representation,
       avg(best_score) FILTER (quarter(dob) = birth_quarter) AS mean_best_score
FROM bests, (VALUES (1, 90.25), (2, 91), (3, 92), (4, 92)) AS quarters (birth_quarter, days)
GROUP BY sex, type, age, birth_quarter, days
