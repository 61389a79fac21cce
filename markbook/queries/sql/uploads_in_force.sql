-- The rows of the newest file with rows at each path.
-- uses: uploaded_rows
SELECT path, row_no,
       * EXCLUDE (path, row_no, modified_at, mode, list_year, path_sex, path_type, path_discipline)
FROM uploaded_rows
QUALIFY rank() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1
