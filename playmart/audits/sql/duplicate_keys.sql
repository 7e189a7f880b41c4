-- uses: users_dim, songs_dim, artists_dim
WITH keyed (table_name, key_value, content) AS (
    SELECT 'users', user_id::VARCHAR, to_json(users_dim) FROM users_dim
    UNION ALL SELECT 'songs', song_id, to_json(songs_dim) FROM songs_dim
    UNION ALL SELECT 'artists', artist_id, to_json(artists_dim) FROM artists_dim
)
SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT content) AS n_variants
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
