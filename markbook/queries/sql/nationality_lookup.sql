-- The country name of each nationality code.
-- uses: type_raw_columns, country_dim
SELECT nationality, coalesce(label, 'Unknown') AS nat_full, count(*) AS row_count
FROM type_raw_columns LEFT JOIN country_dim ON code = lower(nationality)
GROUP BY ALL
