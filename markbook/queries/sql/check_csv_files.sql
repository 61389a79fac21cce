-- The status and measures of each uploaded file.
-- uses: csv_records
SELECT file_id, path,
       CASE WHEN records[1] IS NULL THEN 'empty'
            WHEN open_quote THEN 'open_quote'
            WHEN list_max([len(fields) FOR fields IN records]) > len(records[1]) THEN 'long_row'
            ELSE 'ok' END AS status,
       if(status = 'ok', len(records) - 1, NULL) AS row_count,
       if(status = 'ok', len([1 FOR fields IN records IF len(fields) < len(records[1])]), NULL)
           AS short_rows,
       if(status = 'ok', list_contains(records[1], 'mark'), NULL) AS has_mark,
       strlen(content) AS size_bytes,
       len(string_split(content, chr(10))) - 2 AS line_count
FROM csv_records
