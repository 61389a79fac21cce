-- The top, depth and median of each event and season.
-- uses: legal_performances
WITH depths AS (
    SELECT sex, type, normalized_discipline, season, count(*) AS athletes,
           abs(min(merit)) AS best_mark,
           abs(list(merit ORDER BY merit)[10]) AS tenth_mark,
           abs(list(merit ORDER BY merit)[100]) AS hundredth_mark,
           abs(median(merit)) AS median_mark
    FROM (SELECT sex, type, normalized_discipline, season, competitor, dob, min(merit) AS merit
          FROM legal_performances GROUP BY ALL)
    GROUP BY ALL
)
SELECT *
FROM depths
LEFT JOIN (SELECT sex, type, normalized_discipline, season + 1 AS season, median_mark
    AS previous_median
           FROM depths) USING (sex, type, normalized_discipline, season)
