-- Every case of every entry in the configuration files, numbered in document order.
WITH entries AS (
    SELECT file_name, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
    FROM (SELECT file_name, TRY_CAST(TRY_CAST(body AS JSON) AS JSON[]) AS items FROM config_files)
), cases AS (
    SELECT file_name, entry->>'name' AS option, entry_no,
           unnest(TRY_CAST(entry->'cases' AS JSON[])) AS found,
           generate_subscripts(TRY_CAST(entry->'cases' AS JSON[]), 1) AS case_no
    FROM entries
)
SELECT file_name, option, found, TRY_CAST(found->'values' AS JSON[]) AS offered,
       row_number() OVER (ORDER BY entry_no, case_no) AS place
FROM cases
