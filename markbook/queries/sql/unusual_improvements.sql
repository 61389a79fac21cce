-- The gains over the year before that stand out among peers.
-- uses: legal_performances
WITH scores AS (
    SELECT competitor, dob, sex, type, normalized_discipline, season, max(result_score) AS score
    FROM legal_performances
    WHERE dob IS NOT NULL AND result_score IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT competitor, dob, sex, type, normalized_discipline, this.season,
           (this.season - year(dob))::INT AS age, earlier.score AS previous_score, this.score,
           this.score::BIGINT - earlier.score AS gain
    FROM scores this JOIN scores earlier USING (competitor, dob, sex, type, normalized_discipline)
    WHERE earlier.season = this.season - 1
)
SELECT *, count(*) OVER alike AS peers,
       2.5 * quantile_cont(gain::DOUBLE, 0.75) OVER alike
           - 1.5 * quantile_cont(gain::DOUBLE, 0.25) OVER alike AS gain_limit
FROM steps
WINDOW alike AS (PARTITION BY sex, type, age)
QUALIFY gain > 0 AND gain > gain_limit
