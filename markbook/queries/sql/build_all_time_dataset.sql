-- The all-time dataset with its name.
-- uses: all_time_rows
SELECT 'top_track_field_performances_all_time.csv' AS file_name, * FROM all_time_rows
