-- The readable files whose paths name a list.
-- uses: check_csv_files
WITH located AS (
    SELECT *, string_split(path, '/') AS folders, folders[1] AS mode,
           string_split(folders[-1], '_')[if(mode = 'seasons', 2, 1):] AS parts
    FROM csv_records
    WHERE file_id IN (SELECT file_id FROM check_csv_files WHERE status = 'ok') AND path LIKE '%.csv'
)
SELECT file_id, path, modified_at, records, mode,
       if(mode = 'seasons', TRY_CAST(folders[2] AS INTEGER), NULL) AS list_year,
       folders[-2] AS path_sex, parts[1] AS path_type,
       array_to_string(parts[2:-2], '_') AS path_discipline
FROM located
WHERE len(parts) >= 3
    AND regexp_full_match(path, '(seasons/[0-9]{1,9}/(male|female)|all-time/[^/]+)/[^/]*')
