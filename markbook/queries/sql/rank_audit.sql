-- Printed against computed ranks, per list.
-- uses: clean_performances
WITH ranked AS (
    SELECT *, ltrim(rank, '=')::INTEGER AS printed,
           rank() OVER (PARTITION BY source_id, mode, list_year, sex, age_cat, type, discipline
                        ORDER BY if(track_field = 'track', 1, -1) * mark_numeric) AS computed
    FROM (SELECT DISTINCT * FROM clean_performances WHERE isfinite(mark_numeric)
        AND regexp_full_match(rank, '=?[0-9]{1,9}'))
)
SELECT source_id, mode, list_year, sex, age_cat, type, discipline, count(*) AS ranked_rows,
       max(printed) AS last_rank, count(*) FILTER (printed != computed) AS mismatches,
       min(printed) FILTER (printed != computed) AS first_mismatch
FROM ranked
GROUP BY ALL
