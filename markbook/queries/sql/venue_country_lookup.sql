-- The code in each venue text and its country.
-- uses: type_raw_columns, country_dim
SELECT venue, venue_code, coalesce(label, 'Unknown') AS venue_country, count(*) AS row_count
FROM (
    SELECT venue, nullif(regexp_extract(venue, '\(([\pL\pN_]{3})\)', 1), '') AS venue_code
    FROM type_raw_columns)
LEFT JOIN country_dim ON code = lower(venue_code)
GROUP BY ALL
