-- Repeated, missing and unreadable values per source and list year.
-- uses: clean_performances
WITH texts AS (
    SELECT source_id, mode, list_year, count(date) AS date_texts, count(dob) AS dob_texts
    FROM type_raw_columns
    GROUP BY ALL
)
SELECT c.source_id, c.mode, c.list_year, count(*) AS row_count,
       count(*) - count(DISTINCT c) AS repeated_rows,
       count(*) FILTER (mark_numeric IS NULL) AS missing_marks,
       count(*) FILTER (isinf(mark_numeric)) AS junk_marks,
       count(*) - min(date_texts) AS missing_dates, min(date_texts) - count(date) AS bad_dates,
       count(*) - min(dob_texts) AS missing_dobs, min(dob_texts) - count(dob) AS bad_dobs,
       count(*) FILTER (nat_full = 'Unknown') AS unknown_nationalities,
       count(*) FILTER (venue_country = 'Unknown') AS unknown_venues,
       count(*) FILTER (season != c.list_year) AS off_season
FROM clean_performances c
JOIN texts t
  ON t.source_id = c.source_id AND t.mode = c.mode AND t.list_year IS NOT DISTINCT FROM c.list_year
GROUP BY ALL
