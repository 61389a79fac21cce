-- Each release's range of years and the state of its combined dataset.
WITH yearly AS (
    SELECT release_id, count(*) AS yearly_files, max(modified_at) AS newest,
           min(regexp_extract(path, '[0-9]+')::INTEGER) AS min_year,
           max(regexp_extract(path, '[0-9]+')::INTEGER) AS max_year,
           format('combined_track_field_performances_{}_{}.csv', min_year, max_year)
               AS combined_name
    FROM dataset_listing
    WHERE regexp_full_match(path, 'seasons/[0-9]{1,9}_track_field_performances\.csv')
    GROUP BY release_id
)
SELECT y.release_id, yearly_files, min_year, max_year, combined_name,
       CASE WHEN path IS NULL THEN 'missing' WHEN modified_at < newest THEN 'stale'
           ELSE 'current' END AS state
FROM yearly y
LEFT JOIN dataset_listing l ON l.release_id = y.release_id AND path = 'seasons/' || combined_name
