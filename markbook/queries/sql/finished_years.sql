-- The years that the configuration declares finished.
SELECT DISTINCT unnest(TRY_CAST(TRY_CAST(body AS JSON) AS INTEGER[])) AS list_year
FROM config_files
WHERE file_name = 'completed_seasons.json'
