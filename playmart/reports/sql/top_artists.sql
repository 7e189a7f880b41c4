-- uses: matched_plays, artists_dim
WITH artist_names AS (SELECT artist_id, min(name) AS name FROM artists_dim GROUP BY ALL)
SELECT artist_id, (row_number() OVER (ORDER BY count(*) DESC, artist_id))::INT AS place, name,
       count(*) AS n_plays, count(DISTINCT userid) AS n_listeners,
       count(DISTINCT song_id) AS n_songs
FROM matched_plays LEFT JOIN artist_names USING (artist_id)
GROUP BY artist_id, name
QUALIFY place <= 100
