-- Who beat whom, and how often.
-- uses: valid_performances
WITH entries AS (
    SELECT sex, type, normalized_discipline, venue, date, ltrim(position, '0123456789') AS heat,
           competitor, dob, min(regexp_extract(position, '^[0-9]+')::INTEGER) AS place
    FROM valid_performances
    WHERE regexp_full_match(position, '[0-9]{1,4}([a-z]+[0-9]*)?')
    GROUP BY ALL
)
SELECT sex, type, normalized_discipline, a.competitor, a.dob, b.competitor AS rival, b.dob
           AS rival_dob,
       count(*) FILTER (a.place < b.place) AS wins, count(*) FILTER (a.place > b.place) AS losses,
       max(date) FILTER (a.place < b.place) AS last_win
FROM entries a JOIN entries b USING (sex, type, normalized_discipline, venue, date, heat)
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING wins > 0
