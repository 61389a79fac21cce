-- The rows of the uploaded all-time lists.
-- uses: uploaded_rows
SELECT * EXCLUDE (path, modified_at, mode, list_year) FROM uploaded_rows WHERE mode = 'all-time'
