-- The yearly and all-time datasets together.
-- uses: build_season_datasets, build_all_time_dataset
SELECT file_name, 'seasons' AS mode, * EXCLUDE (file_name) FROM build_season_datasets
UNION ALL BY NAME
SELECT 'all-time' AS mode, * FROM build_all_time_dataset
