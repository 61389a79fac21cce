-- The lists that should exist.
-- uses: requested_targets, discipline_catalog
SELECT source_id, mode, list_year, sex, age_cat, type, discipline,
       concat_ws('/', mode, list_year) || '/' || sex AS folder, requests
FROM requested_targets, discipline_catalog
