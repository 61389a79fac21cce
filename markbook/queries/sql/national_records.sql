-- Each country's records and their holders.
-- uses: legal_performances
SELECT nat_full, sex, type, normalized_discipline, competitor, dob,
       min(mark_numeric) AS record_mark, min(date) AS record_date,
       count(*) OVER (PARTITION BY nat_full, sex, type, normalized_discipline) AS holders
FROM (SELECT * FROM legal_performances
      WHERE nat_full != 'Unknown'
      QUALIFY merit = min(merit) OVER (PARTITION BY nat_full, sex, type, normalized_discipline))
GROUP BY nat_full, sex, type, normalized_discipline, competitor, dob
