-- Whether each attempt is complete, has failed or still waits for pages.
-- uses: judged_pages
SELECT source_id, mode, list_year, sex, age_cat, type, discipline, fetched_at,
       CASE WHEN bool_or(complete) THEN 'complete'
            WHEN bool_or(NOT ok AND page >= 1 AND (end_page IS NULL OR page < end_page))
                THEN 'failed'
            ELSE 'waiting' END AS status,
       end_page,
       max(stored_at) FILTER (complete AND page BETWEEN 1 AND end_page) AS ready_at
FROM judged_pages
GROUP BY ALL
