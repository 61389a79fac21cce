-- What happens to each list when the extracted lists are merged into the raw table.
-- uses: stored_and_extracted
SELECT source_id, mode, list_year, sex, age_cat, type, discipline,
       CASE WHEN bool_and(fresh) THEN 'added' WHEN bool_or(fresh) THEN 'replaced' ELSE 'kept' END
           AS action,
       count(*) FILTER (NOT fresh) AS rows_before,
       if(bool_or(fresh), count(*) FILTER (fresh), count(*)) AS rows_after
FROM stored_and_extracted
GROUP BY ALL
