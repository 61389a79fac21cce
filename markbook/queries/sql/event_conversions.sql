-- How often two events are combined in a season, and the median ratio of their marks.
-- uses: legal_performances
WITH bests AS (
    SELECT *, count(*) OVER (PARTITION BY sex, type, normalized_discipline) AS event_bests
    FROM (SELECT competitor, dob, sex, type, normalized_discipline, season, abs(min(merit)) AS mark
          FROM legal_performances
          GROUP BY ALL)
)
SELECT a.sex, a.type, a.normalized_discipline, b.type AS other_type,
       b.normalized_discipline AS other_discipline, count(*) AS doubles,
       count(DISTINCT (a.competitor, a.dob)) AS athletes, count(*) / max(a.event_bests) AS share,
       quantile_cont(b.mark / a.mark, 0.5) AS factor
FROM bests a
JOIN bests b
  ON a.competitor = b.competitor AND a.dob IS NOT DISTINCT FROM b.dob AND a.sex = b.sex
 AND a.season = b.season
WHERE a.type != b.type OR a.normalized_discipline != b.normalized_discipline
GROUP BY ALL
