-- The verdict on each fetch attempt.
-- uses: judged_pages
SELECT source_id, mode, list_year, sex, age_cat, type, discipline, fetched_at,
       count(*) AS pages_stored, count(*) FILTER (NOT ok) AS pages_failed, end_page, complete,
       coalesce(sum(usable) FILTER (complete AND page BETWEEN 1 AND end_page - 1), 0)::BIGINT
           AS usable_rows
FROM judged_pages
GROUP BY ALL
