-- The wind-legal results, with a merit that is lowest for the best mark.
-- uses: valid_performances
SELECT *, if(track_field = 'track', 1, -1) * mark_numeric AS merit
FROM valid_performances
WHERE wind_legal
