-- The codes that the registry lacks.
-- uses: offered_codes
SELECT code, count(*) FILTER (column_name = 'nat_full') AS nationality_rows,
       count(*) FILTER (column_name = 'venue_country') AS venue_rows,
       count(DISTINCT competitor) AS competitors,
       code IN (SELECT lower(code) FROM country_dim) AS case_mismatch
FROM offered_codes ANTI JOIN country_dim USING (code)
WHERE code IS NOT NULL
GROUP BY code
