-- The first missing page of each list whose newest attempt is incomplete.
-- uses: judged_pages, page_urls
WITH newest AS (
    SELECT * FROM judged_pages JOIN page_urls USING (page_id, ok)
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY list_no) AND NOT complete
), attempts AS (
    SELECT source_id, mode, list_year, sex, age_cat, type, discipline, fetched_at,
           list(page) AS tried, list(if(ok, page, 0)) AS fetched, any_value(url) AS some_url
    FROM newest
    GROUP BY ALL
)
SELECT * EXCLUDE (tried, fetched, some_url),
       [n FOR n IN range(1, len(tried) + 2) IF NOT list_contains(fetched, n)][1]::INTEGER AS page,
       list_contains(tried, page) AS failed,
       regexp_replace(some_url, '&page=-?[0-9]+', '&page=' || page) AS url
FROM attempts
