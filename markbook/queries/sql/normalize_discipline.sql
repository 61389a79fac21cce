-- The standard name and class of each discipline and type.
-- uses: type_raw_columns, built_in_aliases
WITH rules AS (SELECT list([alias_slug, target_slug] ORDER BY alias_no) AS pairs
    FROM built_in_aliases)
SELECT discipline, type,
       coalesce(target_slug, regexp_replace(
           list_reduce(pairs, lambda slug, pair: [replace(slug[1], pair[1], pair[2])],
               [discipline])[1],
           '[-_](u18|u20|senior|girls|boys|[0-9]+(kg|g|cm))$', '')) AS normalized_discipline,
       CASE WHEN type IN ('sprints', 'middlelong', 'hurdles', 'relays', 'road-running',
           'race-walks')
            THEN 'track'
            WHEN type IN ('throws', 'jumps') THEN 'field'
            WHEN type = 'combined-events' THEN 'mixed'
            ELSE 'unknown' END AS track_field,
       row_count
FROM rules, (SELECT discipline, type, count(*) AS row_count FROM type_raw_columns GROUP BY ALL)
LEFT JOIN built_in_aliases ON alias_slug = discipline
