-- The rows of the uploaded season lists.
-- uses: uploaded_rows
SELECT * EXCLUDE (path, modified_at, mode) FROM uploaded_rows WHERE mode = 'seasons'
