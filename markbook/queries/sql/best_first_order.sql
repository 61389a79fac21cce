-- Each row's place in its discipline group.
-- uses: clean_performances
SELECT mode, list_year, sex, type, normalized_discipline,
       rank() OVER (PARTITION BY mode, list_year, sex, type, normalized_discipline
                    ORDER BY if(track_field = 'track', 1, -1) * mark_numeric NULLS LAST)
                        AS sort_pos,
       rank, mark, mark_numeric, competitor, nat_full, age_at_event, date
FROM clean_performances
