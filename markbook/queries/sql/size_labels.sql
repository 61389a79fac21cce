-- Readable sizes of the listed dataset files.
SELECT entry_id, release_id, path, split_part(path, '/', -1) AS file_name, size_bytes,
       CASE WHEN size_bytes > 1073741824 THEN printf('%.2f GB', size_bytes / 1073741824)
            WHEN size_bytes >= 0 THEN printf('%.2f MB', size_bytes / 1048576) END AS file_size,
       CASE WHEN size_bytes >= 0 THEN size_bytes // 1000000 END AS whole_mb
FROM dataset_listing
WHERE path LIKE 'seasons/%.csv' OR (path LIKE 'all-time/%.csv' AND path NOT LIKE '%/%/%')
