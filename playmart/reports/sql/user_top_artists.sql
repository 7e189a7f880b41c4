-- uses: fact_rows
WITH by_song AS (SELECT user_id, artist_id, song_id, count(*) AS n FROM fact_rows GROUP BY ALL)
SELECT user_id, artist_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY sum(n) DESC, artist_id))::INT AS place,
       sum(n)::BIGINT AS n_plays, sum(n) / sum(sum(n)) OVER (PARTITION BY user_id) AS share,
       first(song_id ORDER BY n DESC, song_id) AS top_song_id
FROM by_song
GROUP BY user_id, artist_id
QUALIFY place <= 5
