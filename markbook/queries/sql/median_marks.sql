-- Each result with the lower median mark of its event.
-- uses: valid_performances
SELECT *, quantile_disc(mark_numeric, 0.5) OVER (PARTITION BY sex, type, normalized_discipline)
           AS median_mark
FROM valid_performances
