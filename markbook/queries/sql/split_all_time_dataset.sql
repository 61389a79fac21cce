-- The manifest of the all-time splits.
-- uses: split_outputs
SELECT split, sex, name, stem || '.csv' AS path, row_count, column_count
FROM split_outputs
WHERE mode = 'all-time'
