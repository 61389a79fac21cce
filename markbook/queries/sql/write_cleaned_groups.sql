-- The manifest of the exported discipline groups.
-- uses: merge_variants
SELECT file_name, sum(row_count)::BIGINT AS row_count
FROM merge_variants
WHERE mode IN ('seasons', 'all-time') AND file_name IS NOT NULL
GROUP BY file_name
