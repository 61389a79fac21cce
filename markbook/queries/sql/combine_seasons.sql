-- The multi-year dataset with its name.
-- uses: season_rows
SELECT format('combined_track_field_performances_{}_{}.csv',
              min(list_year) OVER (), max(list_year) OVER ()) AS file_name,
       * EXCLUDE (list_year)
FROM season_rows
