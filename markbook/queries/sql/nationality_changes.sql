-- The days on which athletes changed country.
-- uses: valid_performances
SELECT competitor, dob, sex, date AS change_date, lag(date) OVER career AS previous_date,
       lag(country) OVER career AS from_country, country AS to_country
FROM (SELECT competitor, dob, sex, date, min(nat_full) AS country
      FROM valid_performances
      WHERE dob IS NOT NULL AND nat_full != 'Unknown'
      GROUP BY ALL)
WINDOW career AS (PARTITION BY competitor, dob, sex ORDER BY date)
QUALIFY from_country != to_country
