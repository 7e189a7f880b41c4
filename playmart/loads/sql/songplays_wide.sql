-- uses: fact_rows, users_dim, songs_dim, artists_dim, time_dim
SELECT start_time, user_id, song_id, f.artist_id, f.level, u.gender, u.level AS current_level,
       s.title, s.year AS release_year, a.name AS artist_name, a.location AS artist_location,
       t.hour, t.weekday
FROM fact_rows f
LEFT JOIN (SELECT DISTINCT ON (user_id) * FROM users_dim ORDER BY ALL NULLS LAST) u USING (user_id)
LEFT JOIN (SELECT DISTINCT ON (song_id) * FROM songs_dim ORDER BY ALL NULLS LAST) s USING (song_id)
LEFT JOIN (SELECT DISTINCT ON (artist_id) * FROM artists_dim ORDER BY ALL NULLS LAST) a
    ON a.artist_id = f.artist_id
LEFT JOIN time_dim t USING (start_time)
