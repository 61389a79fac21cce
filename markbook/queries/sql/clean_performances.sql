-- The typed performance table.
-- uses: normalize_discipline, parse_mark, parse_dates, nationality_lookup, venue_country_lookup
SELECT t.* REPLACE (d.dob AS dob, d.date AS date),
       normalized_discipline, track_field, mark_numeric, nat_full, venue_country, age_at_event,
           season
FROM type_raw_columns t
JOIN normalize_discipline e
  ON e.discipline IS NOT DISTINCT FROM t.discipline AND e.type IS NOT DISTINCT FROM t.type
JOIN parse_mark m ON m.mark IS NOT DISTINCT FROM t.mark
JOIN parse_dates d ON dob_text IS NOT DISTINCT FROM t.dob AND date_text IS NOT DISTINCT FROM t.date
JOIN nationality_lookup n ON n.nationality IS NOT DISTINCT FROM t.nationality
JOIN venue_country_lookup v ON v.venue IS NOT DISTINCT FROM t.venue
