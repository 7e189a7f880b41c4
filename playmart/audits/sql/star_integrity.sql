-- uses: songplay_identity, users_dim, songs_dim, artists_dim, time_dim
WITH keys AS (
    SELECT 'songplays' AS table_name, songplay_id::VARCHAR AS key FROM songplay_identity
    UNION ALL SELECT 'users', user_id::VARCHAR FROM users_dim
    UNION ALL SELECT 'songs', song_id FROM songs_dim
    UNION ALL SELECT 'artists', artist_id FROM artists_dim
    UNION ALL SELECT 'time', start_time::VARCHAR FROM time_dim
),
links AS (
    SELECT 'users' AS table_name, user_id::VARCHAR AS key FROM songplay_identity
    UNION ALL SELECT 'songs', song_id FROM songplay_identity
    UNION ALL SELECT 'artists', artist_id FROM songplay_identity
    UNION ALL SELECT 'time', start_time::VARCHAR FROM songplay_identity
),
repeated AS (SELECT table_name, key FROM keys GROUP BY ALL HAVING count(*) > 1),
broken AS (SELECT * FROM links ANTI JOIN keys USING (table_name, key)),
counts AS (
    SELECT name AS table_name,
           (SELECT count(*) FROM repeated WHERE repeated.table_name = name) AS n_repeated_keys,
           (SELECT count(DISTINCT key) FROM broken WHERE broken.table_name = name) AS n_missing_keys,
           (SELECT count(*) FROM broken WHERE broken.table_name = name) AS n_orphan_plays
    FROM unnest(['songplays', 'users', 'songs', 'artists', 'time']) AS star(name)
)
SELECT *, (n_repeated_keys = 0 OR table_name IN ('users', 'songs', 'artists'))
          AND (n_missing_keys = 0 OR table_name IN ('users', 'artists')) AS is_sound
FROM counts
