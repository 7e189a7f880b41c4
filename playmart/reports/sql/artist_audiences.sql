-- uses: fact_rows, songs_dim, artists_dim, users_dim, time_dim
WITH in_range AS (
    SELECT row_number() OVER () AS songplay_id, * FROM fact_rows
    WHERE start_time >= TIMESTAMP '2025-01-20' AND start_time < TIMESTAMP '2025-02-17'
)
SELECT a.name AS artist_name, s.year AS release_year, u.gender, t.weekday, count(*) AS n_joined,
       count(DISTINCT p.songplay_id) AS n_plays, count(DISTINCT p.user_id) AS n_listeners
FROM in_range p
JOIN songs_dim s ON p.song_id = s.song_id
JOIN artists_dim a ON p.artist_id = a.artist_id
JOIN users_dim u ON p.user_id = u.user_id
JOIN time_dim t ON p.start_time = t.start_time
GROUP BY ALL
