-- Each result against the records that stood on its day.
-- uses: valid_performances
SELECT competitor, dob, sex, type, normalized_discipline, date, venue, position, mark_numeric,
           nat_full,
       abs(min(merit) OVER (
           PARTITION BY sex, type, normalized_discipline ORDER BY date
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)) AS standing_record,
       abs(min(merit) FILTER (nat_full != 'Unknown') OVER (
           PARTITION BY sex, type, normalized_discipline, nat_full ORDER BY date
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)) AS national_record,
       if(track_field = 'track', standing_record / mark_numeric, mark_numeric / standing_record)
           AS record_ratio
FROM (SELECT *, CASE WHEN wind_legal THEN if(track_field = 'track', 1, -1) * mark_numeric END
    AS merit
      FROM valid_performances)
