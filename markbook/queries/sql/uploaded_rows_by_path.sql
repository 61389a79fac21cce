-- Uploaded rows in the shape of the raw table, with the file as source and the event from the path.
-- Groups in which no file has a mark column are left out.
-- uses: uploaded_rows, built_in_aliases
WITH rules AS (
    SELECT list([alias_slug, target_slug] ORDER BY alias_no) AS pairs FROM built_in_aliases
), usable AS (
    SELECT file_id
    FROM rules, uploaded_lists
    QUALIFY bool_or(list_contains(records[1], 'mark')) OVER (
        PARTITION BY mode, list_year, path_sex, path_type, regexp_replace(
            list_reduce(pairs, lambda slug, pair: [replace(slug[1], pair[1], pair[2])],
                        [path_discipline])[1],
            '[-_](u18|u20|senior|girls|boys|[0-9]+(kg|g|cm))$', ''))
)
SELECT file_id AS source_id, mode, list_year, rank, mark, wind, competitor, dob, nationality,
       position, venue, date, result_score, path_discipline AS discipline, path_type AS type,
       sex, age_cat
FROM uploaded_rows SEMI JOIN usable USING (file_id)
