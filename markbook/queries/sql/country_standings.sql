-- The placing table of each season.
-- uses: season_top_lists
SELECT season, nat_full, sum(9 - place)::BIGINT AS points, count(*) AS finalists,
       count(*) FILTER (place = 1) AS firsts, count(*) FILTER (place = 2) AS seconds,
       count(*) FILTER (place = 3) AS thirds,
       (rank() OVER (PARTITION BY season ORDER BY sum(9 - place) DESC))::INTEGER AS standing
FROM season_top_lists
WHERE place <= 8 AND nat_full != 'Unknown'
GROUP BY season, nat_full
