-- The slope of mark on wind within athletes' seasons.
-- uses: median_marks
SELECT sex, type, normalized_discipline, count(DISTINCT (competitor, dob, season)) AS series_count,
       count(*) AS performances, sum(x * y) / sum(x * x) AS slope
FROM (SELECT *, wind - avg(wind) OVER series AS x, mark_numeric - avg(mark_numeric) OVER series AS y
      FROM median_marks
      WHERE wind BETWEEN -10 AND 10 AND mark_numeric BETWEEN median_mark / 2 AND median_mark * 2
      WINDOW series AS (PARTITION BY competitor, dob, sex, type, normalized_discipline, season)
      QUALIFY count(DISTINCT wind) OVER series > 1)
GROUP BY ALL
