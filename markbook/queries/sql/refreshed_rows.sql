-- The raw table after the refetched lists of 2026 have replaced the stored ones.
-- uses: stored_and_extracted
SELECT * EXCLUDE (fresh)
FROM stored_and_extracted
WHERE NOT fresh OR (mode = 'seasons' AND list_year = 2026)
QUALIFY fresh = bool_or(fresh) OVER (
    PARTITION BY source_id, mode, list_year, sex, age_cat, type, discipline)
