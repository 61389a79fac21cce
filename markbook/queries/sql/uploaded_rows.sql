-- The records of the uploaded lists, bound to the raw columns by name.
-- uses: uploaded_lists
SELECT * EXCLUDE (header, fields),
       fields[list_position(header, 'rank')] AS rank,
       fields[list_position(header, 'mark')] AS mark,
       fields[list_position(header, 'wind')] AS wind,
       fields[list_position(header, 'competitor')] AS competitor,
       fields[list_position(header, 'dob')] AS dob,
       fields[list_position(header, 'nationality')] AS nationality,
       fields[list_position(header, 'position')] AS position,
       fields[list_position(header, 'venue')] AS venue,
       fields[list_position(header, 'date')] AS date,
       fields[list_position(header, 'result_score')] AS result_score,
       fields[list_position(header, 'discipline')] AS discipline,
       fields[list_position(header, 'type')] AS type,
       fields[list_position(header, 'sex')] AS sex,
       fields[list_position(header, 'age_cat')] AS age_cat
FROM (
    SELECT file_id, generate_subscripts(records[2:], 1)::INTEGER AS row_no,
           * EXCLUDE (file_id, records), records[1] AS header, unnest(records[2:]) AS fields
    FROM uploaded_lists)
