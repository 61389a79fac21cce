-- Each page with its counts of rows and the end page of its attempt.
-- uses: extract_table_rows
WITH counts AS (
    SELECT page_id, count(*) FILTER (cell_count >= 11) AS usable
               FROM extract_table_rows GROUP BY ALL
), ended AS (
    SELECT * EXCLUDE (html),
           dense_rank() OVER (ORDER BY source_id, mode, list_year, sex, age_cat, type, discipline)
               AS list_no,
           min(page) FILTER (ok AND page >= 1 AND usable IS NULL) OVER (
               PARTITION BY source_id, mode, list_year, sex, age_cat, type, discipline, fetched_at
           ) AS end_page
    FROM result_pages LEFT JOIN counts USING (page_id)
)
SELECT *,
       coalesce(count(DISTINCT page) FILTER (ok AND page BETWEEN 1 AND end_page)
                OVER (PARTITION BY list_no, fetched_at) = end_page, false) AS complete
FROM ended
