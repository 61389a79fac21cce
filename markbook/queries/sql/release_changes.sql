-- The yearly datasets that differ from those of the release before.
WITH releases AS (
    SELECT release_id, row_number() OVER (ORDER BY max(modified_at), release_id) AS release_no
    FROM dataset_listing
    GROUP BY release_id
), yearly AS (
    SELECT release_no, TRY_CAST(regexp_extract(path, '[0-9]+') AS INTEGER) AS list_year,
           sum(size_bytes)::BIGINT AS bytes, true AS listed
    FROM dataset_listing JOIN releases USING (release_id)
    WHERE regexp_full_match(path, 'seasons/[0-9]{1,9}_track_field_performances\.csv')
    GROUP BY ALL
)
SELECT release_id, list_year,
       CASE WHEN earlier.listed IS NULL THEN 'added'
            WHEN later.listed IS NULL THEN 'removed'
            WHEN later.bytes > earlier.bytes THEN 'grown'
            WHEN later.bytes < earlier.bytes THEN 'shrunk' END AS change,
       earlier.bytes AS bytes_before, later.bytes AS bytes_after
FROM yearly later
FULL JOIN (SELECT * REPLACE (release_no + 1 AS release_no) FROM yearly) earlier
    USING (release_no, list_year)
JOIN releases USING (release_no)
WHERE change IS NOT NULL
