-- The venues with at least half a per cent of an event type's rows.
-- uses: type_raw_columns
SELECT type, venue, (sum(count(*)) OVER (PARTITION BY type))::BIGINT AS type_rows, count(*)
           AS listings
FROM type_raw_columns
WHERE type IS NOT NULL AND venue IS NOT NULL
GROUP BY type, venue
QUALIFY listings * 200 >= type_rows
