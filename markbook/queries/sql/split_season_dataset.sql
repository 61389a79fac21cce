-- The manifest of the multi-year splits.
-- uses: split_outputs
SELECT split, sex, name,
       concat(stem, '_' || min_season, '-' || nullif(max_season, min_season), '.csv') AS path,
       row_count, column_count, min_season, max_season
FROM split_outputs
WHERE mode = 'seasons'
