-- Each requested source, mode and year.
SELECT source_id, 'seasons' AS mode, coalesce(list_year, year(requested_at))::INTEGER AS list_year,
       count(DISTINCT request_id) AS requests
FROM run_requests r
WHERE coalesce(r.mode, 'both') IN ('seasons', 'both')
GROUP BY ALL
UNION ALL
SELECT source_id, 'all-time', NULL, count(DISTINCT request_id)
FROM run_requests
WHERE coalesce(mode, 'both') IN ('all-time', 'both')
GROUP BY ALL
