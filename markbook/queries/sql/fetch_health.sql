-- Pages, failures and late arrivals per source and hour.
SELECT source_id, date_trunc('hour', fetched_at) AS hour_start, count(*) AS pages,
       count(*) FILTER (NOT ok) AS failed_pages,
       count(*) FILTER (stored_at > fetched_at + INTERVAL 1 HOUR) AS late_pages,
       coalesce(sum(strlen(html)), 0)::BIGINT AS html_bytes,
       count(*) FILTER (NOT ok) / count(*) AS failure_rate
FROM result_pages
GROUP BY ALL
