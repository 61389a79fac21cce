-- The differences between two catalogs and the stored data behind each entry.
-- uses: catalogs
SELECT sex, age_cat, discipline, type,
       CASE WHEN count(file_name) = 2 THEN 'kept'
            WHEN min(file_name) = 'options_edited.json' THEN 'added'
            WHEN min(file_name) = 'options.json' THEN 'removed'
            ELSE 'unlisted' END AS change,
       count(DISTINCT (source_id, mode, list_year)) FILTER (source_id IS NOT NULL) AS stored_lists,
       count(source_id) AS stored_rows
FROM (SELECT * FROM raw_performances UNION ALL BY NAME SELECT * FROM catalogs)
GROUP BY ALL
