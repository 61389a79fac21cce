-- The disciplines offered for each sex and age category.
-- uses: catalogs
SELECT sex, age_cat, discipline, type FROM catalogs WHERE file_name = 'options.json'
