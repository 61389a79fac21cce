-- The unbroken runs of attempts that show each result.
-- uses: fetched_rows
WITH sightings AS (
    SELECT * EXCLUDE (rank), attempt_no - dense_rank() OVER (
        PARTITION BY list_no, mark, wind, competitor, dob, nationality, position, venue, date,
            result_score
        ORDER BY attempt_no) AS run
    FROM fetched_rows
), runs AS (
    SELECT source_id, mode, list_year, sex, age_cat, type, discipline, mark, wind, competitor, dob,
           nationality, position, venue, date, result_score, list_no, run,
           min(fetched_at) AS valid_from, max(attempt_no) + 1 AS attempt_no
    FROM sightings
    GROUP BY ALL
)
SELECT * EXCLUDE (list_no, run, attempt_no)
FROM runs
LEFT JOIN (SELECT DISTINCT list_no, attempt_no, fetched_at AS valid_to FROM fetched_rows)
USING (list_no, attempt_no)
