-- uses: fact_rows, songs_dim
WITH details AS (
    SELECT song_id, min(title) AS title, max(duration) AS duration FROM songs_dim GROUP BY ALL
)
SELECT song_id, title, duration, count(*) AS n_plays,
       count(*) FILTER (level = 'paid') AS n_paid_plays, count(*) * duration AS play_seconds
FROM fact_rows JOIN details USING (song_id)
GROUP BY song_id, title, duration
