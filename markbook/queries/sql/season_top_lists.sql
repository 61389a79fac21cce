-- The top 20 of each season and event.
-- uses: legal_performances
WITH bests AS (
    SELECT *, count(*) OVER athlete AS performances
    FROM legal_performances
    WINDOW athlete AS (PARTITION BY season, sex, type, normalized_discipline, competitor, dob)
    QUALIFY row_number() OVER (athlete ORDER BY merit, date, nat_full) = 1
)
SELECT season, sex, type, normalized_discipline, competitor, dob,
       (rank() OVER (PARTITION BY season, sex, type, normalized_discipline ORDER BY merit))::INTEGER
           AS place,
       mark_numeric AS best_mark, date AS best_date, nat_full, performances
FROM bests
QUALIFY place <= 20
