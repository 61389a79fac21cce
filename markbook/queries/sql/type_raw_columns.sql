-- Raw rows with missing-value tokens as nulls, and wind and score as numbers.
WITH tokens AS (
    SELECT ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing
), present AS (
    SELECT source_id, mode, list_year,
           CASE WHEN NOT list_contains(missing, COLUMNS(* EXCLUDE (source_id, mode, list_year,
               missing)))
                THEN COLUMNS(* EXCLUDE (source_id, mode, list_year, missing)) END
    FROM raw_performances, tokens
), numbers AS (
    SELECT *,
           '^[\s\pZ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\s\pZ]*$' AS pattern,
           TRY_CAST(regexp_extract(wind, pattern, 1) AS DOUBLE) AS speed,
           TRY_CAST(regexp_extract(result_score, pattern, 1) AS DOUBLE) AS points
    FROM present
)
SELECT * EXCLUDE (pattern, speed, points) REPLACE (
    CASE WHEN isfinite(speed) THEN speed END AS wind,
    CASE WHEN points = floor(points) THEN TRY_CAST(points AS INTEGER) END AS result_score)
FROM numbers
