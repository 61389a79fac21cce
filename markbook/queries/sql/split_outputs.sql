-- The outputs of splitting the multi-year and the all-time dataset.
-- uses: season_rows, all_time_rows
WITH published AS (
    SELECT *, type IS NOT DISTINCT FROM 'relays' AS relay
    FROM (SELECT 'seasons' AS mode, sex, type, normalized_discipline, season FROM season_rows
          UNION ALL
          SELECT 'all-time', sex, type, normalized_discipline, season FROM all_time_rows)
), routed AS (
    SELECT mode, 'global' AS split, NULL AS sex, if(relay, 'relay_events', 'individual_events')
               AS name,
           'split_global' AS folder, relay, season
    FROM published
    UNION ALL
    SELECT mode, 'type', sex, type, 'split_by_type/' || sex, relay, season
    FROM published WHERE NOT relay
    UNION ALL
    SELECT mode, 'discipline', sex, normalized_discipline, 'split_by_discipline/' || sex, relay,
               season
    FROM published WHERE NOT relay
    UNION ALL
    SELECT mode, 'relay', sex, normalized_discipline, sex || '/relays', relay, season
    FROM published WHERE relay
)
SELECT mode, split, sex, name, folder || '/' || name AS stem, count(*) AS row_count,
       if(relay, 19, 21) AS column_count, min(season) AS min_season, max(season) AS max_season
FROM routed
WHERE folder IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT mode, 'global', NULL, 'individual_events', 'split_global/individual_events',
       0, 21, NULL, NULL
FROM (VALUES ('seasons'), ('all-time')) AS modes (mode)
ANTI JOIN (FROM published WHERE NOT relay) USING (mode)
