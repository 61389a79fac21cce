-- The requested seasons that are still open in 2026.
-- uses: requested_targets, finished_years
SELECT source_id, list_year, list_year = 2026 AS is_current, requests
FROM requested_targets
ANTI JOIN (SELECT * FROM finished_years WHERE list_year != 2026) USING (list_year)
WHERE mode = 'seasons'
