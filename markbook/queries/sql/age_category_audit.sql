-- Competitors with an implausible age or one too high for their list.
-- uses: clean_performances
SELECT competitor, dob, sex, age_cat,
       CASE WHEN age_at_event NOT BETWEEN 10 AND 100 THEN 'implausible'
            WHEN age_at_event >= CASE age_cat WHEN 'u18' THEN 18 WHEN 'u20' THEN 20 END
                THEN 'over_age'
       END AS problem,
       count(*) AS row_count, min(age_at_event) AS min_age, max(age_at_event) AS max_age,
       min(date) AS first_date, max(date) AS last_date
FROM clean_performances
WHERE problem IS NOT NULL
GROUP BY ALL
