-- uses: matched_plays
SELECT song_id, (row_number() OVER (ORDER BY count(*) DESC, song_id))::INT AS place,
       min(title) AS title, count(*) AS n_plays, count(DISTINCT userid) AS n_listeners
FROM matched_plays
GROUP BY song_id
QUALIFY place <= 100
