-- The rows that added aliases move to another discipline group.
-- uses: clean_performances
WITH aliases AS (
    SELECT alias_slug, arg_max(target_slug, (added, alias_no)) AS target_slug,
           min((added, alias_no)) AS place
    FROM (SELECT false AS added, * FROM built_in_aliases UNION ALL SELECT true, *
        FROM extra_aliases)
    WHERE alias_slug != '' AND target_slug IS NOT NULL
    GROUP BY ALL
), rules AS (
    SELECT list([alias_slug, target_slug] ORDER BY place) AS pairs FROM aliases
)
SELECT mode, list_year, sex, type, discipline, normalized_discipline AS old_discipline,
       coalesce(target_slug, regexp_replace(
           list_reduce(pairs, lambda slug, pair: [replace(slug[1], pair[1], pair[2])],
               [discipline])[1],
           '[-_](u18|u20|senior|girls|boys|[0-9]+(kg|g|cm))$', '')) AS new_discipline,
       count(*) AS row_count
FROM rules, clean_performances LEFT JOIN aliases ON alias_slug = discipline
WHERE old_discipline != new_discipline
GROUP BY ALL
