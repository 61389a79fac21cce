-- One row per real individual result.
-- uses: clean_performances
SELECT competitor, dob, sex, type, normalized_discipline, date, venue, position, mark_numeric,
       track_field, max(c.wind) AS wind, coalesce(max(c.wind) <= 2, true) AS wind_legal,
       max(result_score) AS result_score,
       coalesce(min(nullif(nat_full, 'Unknown')), 'Unknown') AS nat_full,
       venue_country, age_at_event, season, count(*) AS listings
FROM clean_performances c
WHERE track_field != 'unknown' AND type != 'relays' AND isfinite(mark_numeric) AND mark_numeric > 0
  AND competitor IS NOT NULL AND sex IS NOT NULL
  AND normalized_discipline IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
