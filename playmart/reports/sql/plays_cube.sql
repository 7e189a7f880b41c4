-- uses: matched_plays
SELECT grouping(month_start, level, location)::INT AS rolled_up, month_start, level, location,
       count(*) AS n_plays, count(DISTINCT userid) AS n_listeners,
       count(DISTINCT song_id) AS n_songs
FROM matched_plays
GROUP BY CUBE (month_start, level, location)
HAVING count(*) > 0
