-- The raw rows of each list's newest complete attempt with rows.
-- uses: fetched_rows
SELECT * EXCLUDE (list_no, fetched_at, attempt_no)
FROM fetched_rows
QUALIFY attempt_no = max(attempt_no) OVER (PARTITION BY list_no)
