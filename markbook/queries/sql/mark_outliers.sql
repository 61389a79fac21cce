-- The results far from their event's median.
-- uses: median_marks
SELECT competitor, dob, sex, type, normalized_discipline, date, venue, position, mark_numeric,
       median_mark, mark_numeric / median_mark AS ratio, if(ratio < 1, 'low', 'high') AS side
FROM median_marks
WHERE mark_numeric NOT BETWEEN median_mark / 2 AND median_mark * 2
