-- The records of each uploaded file as lists of values. This holds for files without a lone
-- carriage return and without text after a closing quote.
WITH lexed AS (
    SELECT *, '(?:"(?:[^"]|"")*(?:"|$)|[^,\r\n]*)' AS field,
           [line FOR line IN regexp_extract_all(
                regexp_replace(content, '^\x{FEFF}', ''),
                '(' || field || '(?:,' || field || ')*)(?:\r?\n|$)', 1)
            IF line != ''] AS lines
    FROM raw_files
)
SELECT * EXCLUDE (field, lines),
       regexp_full_match(lines[-1], '(?:(?:"(?:[^"]|"")*"|[^,"][^,]*)?,)*"(?:[^"]|"")*')
           AS open_quote,
       [[nullif(if(text ^@ '"', replace(text[2:-2], '""', '"'), text), '')
         FOR text IN regexp_extract_all(line || ',', '(' || field || '),', 1)]
        FOR line IN lines] AS records
FROM lexed
