-- The up to two country codes of each cleaned row, and the labels they have.
-- uses: clean_performances
SELECT mode, list_year, 'nat_full' AS column_name, lower(nationality) AS code,
       nat_full AS old_label, competitor
FROM clean_performances
UNION ALL
SELECT mode, list_year, 'venue_country', lower(venue_code), v.venue_country, NULL
FROM clean_performances JOIN venue_country_lookup v USING (venue)
