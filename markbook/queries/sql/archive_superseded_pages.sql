-- Where each page is once the superseded fetches have been archived.
-- uses: latest_snapshot
SELECT page_id, p.source_id, p.mode, p.list_year, p.sex, p.age_cat, p.type, p.discipline,
       p.fetched_at, page,
       CASE WHEN p.fetched_at = s.fetched_at THEN 'in_force'
            WHEN p.fetched_at < s.fetched_at THEN 'archived'
            ELSE 'kept' END AS status,
       strlen(html) AS html_bytes
FROM result_pages p
LEFT JOIN latest_snapshot s
  ON (p.source_id, p.mode, p.list_year, p.sex, p.age_cat, p.type, p.discipline)
     IS NOT DISTINCT FROM (s.source_id, s.mode, s.list_year, s.sex, s.age_cat, s.type, s.discipline)
