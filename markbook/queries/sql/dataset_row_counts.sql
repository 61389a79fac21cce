-- The inventory without its sizes, which depend on how the datasets are stored.
-- uses: build_season_datasets, combine_seasons, split_season_dataset, build_all_time_dataset
SELECT path, split_part(path, '/', -1) AS file_name, row_count,
       rank() OVER (ORDER BY row_count DESC) AS sort_pos
FROM (
    SELECT 'seasons/' || path AS path, row_count FROM split_season_dataset
    UNION ALL SELECT 'seasons/' || file_name, count(*) FROM build_season_datasets GROUP BY ALL
    UNION ALL SELECT 'seasons/' || file_name, count(*) FROM combine_seasons GROUP BY ALL
    UNION ALL SELECT 'all-time/' || file_name, count(*) FROM build_all_time_dataset GROUP BY ALL)
