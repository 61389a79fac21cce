-- The dates, age and season behind each pair of printed dates.
-- uses: type_raw_columns
SELECT dob_text, date_text,
       CASE WHEN regexp_full_match(dob_text, pattern)
           THEN try_strptime(dob_text, '%d %b %Y')::DATE END AS dob,
       CASE WHEN regexp_full_match(date_text, pattern)
           THEN try_strptime(date_text, '%d %b %Y')::DATE END AS date,
       floor((date - dob) / 365)::INTEGER AS age_at_event,
       year(date)::INTEGER AS season,
       row_count
FROM (
    SELECT dob AS dob_text, date AS date_text, count(*) AS row_count,
           '[0-9]{1,2} +[A-Za-z]{3} +[0-9]{4}' AS pattern
    FROM type_raw_columns
    GROUP BY ALL)
