-- The country registry of each configuration file.
-- uses: option_cases
SELECT file_name, item->>'value' AS code, arg_max(item->>'label', (place, item_no)) AS label
FROM (
    SELECT file_name, place, unnest(offered) AS item, generate_subscripts(offered, 1) AS item_no
    FROM option_cases
    WHERE option = 'region' AND (found->>'regionType') = 'countries')
WHERE code != '' AND (item->>'label') != ''
GROUP BY ALL
