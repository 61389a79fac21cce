-- The yearly datasets with their names.
-- uses: season_rows
SELECT list_year || '_track_field_performances.csv' AS file_name, * FROM season_rows
