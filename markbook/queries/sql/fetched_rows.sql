-- The raw rows of all complete attempts, which are numbered within each list.
-- uses: judged_pages
SELECT source_id, mode, list_year, cells[1] AS rank, cells[2] AS mark, cells[3] AS wind,
       cells[4] AS competitor, cells[5] AS dob, cells[6] AS nationality, cells[7] AS position,
       cells[9] AS venue, cells[10] AS date, cells[11] AS result_score,
       discipline, type, sex, age_cat, list_no, fetched_at,
       dense_rank() OVER (PARTITION BY list_no ORDER BY fetched_at) AS attempt_no
FROM judged_pages JOIN extract_table_rows USING (page_id)
WHERE complete AND page BETWEEN 1 AND end_page - 1 AND cell_count >= 11
