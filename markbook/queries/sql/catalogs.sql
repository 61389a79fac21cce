-- The discipline catalog of each configuration file.
-- uses: option_cases
WITH latest AS (
    SELECT file_name, found->>'gender' AS sex, found->>'ageCategory' AS age_cat, offered
    FROM option_cases
    WHERE option = 'disciplineCode'
    QUALIFY place = max(place) OVER (PARTITION BY file_name, sex, age_cat)
)
SELECT DISTINCT file_name, sex, age_cat,
       item->>'disciplineNameUrlSlug' AS discipline, item->>'typeNameUrlSlug' AS type
FROM (SELECT *, unnest(offered) AS item FROM latest)
WHERE discipline IS NOT NULL AND type IS NOT NULL
