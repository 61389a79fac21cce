-- The raw table together with the rows extracted from the pages.
-- uses: extract_performances
SELECT *, false AS fresh FROM raw_performances
UNION ALL BY NAME
SELECT *, true AS fresh FROM extract_performances
