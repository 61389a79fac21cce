-- Each athlete's season bests against their earlier ones.
-- uses: legal_performances
SELECT competitor, dob, sex, type, normalized_discipline, season, abs(merit) AS season_best,
       lag(season) OVER career AS previous_season, abs(lag(merit) OVER career) AS previous_best,
       abs(min(merit) OVER career) AS career_best,
       arg_min(season, (merit, season)) OVER career = season AS is_personal_best
FROM (SELECT competitor, dob, sex, type, normalized_discipline, season, min(merit) AS merit
      FROM legal_performances GROUP BY ALL)
WINDOW career AS (PARTITION BY competitor, dob, sex, type, normalized_discipline ORDER BY season)
