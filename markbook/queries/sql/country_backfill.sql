-- The country names that the edited registry changes.
-- uses: offered_codes
SELECT mode, list_year, column_name, code, old_label, coalesce(label, 'Unknown') AS new_label,
       count(*) AS row_count
FROM offered_codes
LEFT JOIN (SELECT * FROM registries WHERE file_name = 'options_edited.json') USING (code)
WHERE old_label != new_label
GROUP BY ALL
