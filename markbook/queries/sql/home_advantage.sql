-- Scores at home and abroad, by country.
-- uses: valid_performances
SELECT nat_full, count(*) AS pairings, sum(len(home))::BIGINT AS home_rows,
       sum(len(away))::BIGINT AS away_rows,
       avg(list_avg(home)) AS home_score, avg(list_avg(away)) AS away_score
FROM (SELECT competitor, dob, sex, type, normalized_discipline, season, nat_full,
             list(result_score) FILTER (nat_full = venue_country) AS home,
             list(result_score) FILTER (nat_full != venue_country) AS away
      FROM valid_performances
      WHERE result_score IS NOT NULL AND 'Unknown' NOT IN (nat_full, venue_country)
      GROUP BY ALL)
WHERE len(home) > 0 AND len(away) > 0
GROUP BY ALL
