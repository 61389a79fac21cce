-- The number behind each printed mark.
-- uses: type_raw_columns
WITH marks AS (
    SELECT mark, count(*) AS row_count,
           [TRY_CAST(regexp_extract(
                part, '^[\s\pZ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)[\s\pZ]*$',
                    1) AS DOUBLE)
            FOR part IN string_split(replace(lower(mark), 'h', ''), ':')] AS parts
    FROM type_raw_columns
    GROUP BY mark
), valued AS (
    SELECT *, CASE len(parts) WHEN 1 THEN parts[1]
                              WHEN 2 THEN parts[1] * 60 + parts[2]
                              WHEN 3 THEN parts[1] * 3600 + parts[2] * 60 + parts[3] END AS amount
    FROM marks
)
SELECT mark,
       CASE WHEN isfinite(amount) THEN amount WHEN mark IS NOT NULL THEN 'inf' END AS mark_numeric,
       CASE WHEN mark IS NULL THEN 'missing' WHEN isfinite(amount) THEN 'valid' ELSE 'junk' END
           AS status,
       row_count
FROM valued
