-- Country codes and their names.
-- uses: registries
SELECT code, label FROM registries WHERE file_name = 'options.json'
