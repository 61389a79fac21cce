-- The files whose rows contradict their path.
-- uses: uploaded_rows
SELECT file_id, path, count(*) AS row_count,
       count(*) FILTER (sex IS DISTINCT FROM path_sex) AS sex_mismatches,
       count(*) FILTER (type IS DISTINCT FROM path_type) AS type_mismatches,
       count(*) FILTER (discipline IS DISTINCT FROM path_discipline) AS discipline_mismatches
FROM uploaded_rows
GROUP BY file_id, path
HAVING sex_mismatches + type_mismatches + discipline_mismatches > 0
