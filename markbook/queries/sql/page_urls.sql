-- The address of each stored page.
SELECT page_id, ok,
       CASE WHEN mode = 'seasons' THEN format(
                'https://s{0}.example/records/toplists/{1}/{2}/all/{3}/{4}/{6}'
                || '?regionType=world&timing=all&windReading=all&page={5}'
                || '&bestResultsOnly=false&maxResultsByCountry=all&ageCategory={4}',
                source_id, type, discipline, sex, age_cat, page, list_year)
            ELSE format(
                'https://s{0}.example/records/all-time-toplists/{1}/{2}/all/{3}/{4}'
                || '?regionType=world&page={5}&bestResultsOnly=false&firstDay=1900-01-01'
                || '&lastDay={6}&maxResultsByCountry=all&ageCategory={4}',
                source_id, type, discipline, sex, age_cat, page, strftime(fetched_at, '%Y-%m-%d'))
       END AS url
FROM result_pages
