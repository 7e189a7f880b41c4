-- uses: fact_rows, users_dim, songs_dim, artists_dim, time_dim
WITH candidates AS (
    SELECT 1 FROM staging_events JOIN staging_songs ON song = title AND artist = artist_name
    WHERE page = 'NextSong'
)
SELECT 'songplays' AS table_name, count(*) AS n_rows, count(*) AS n_keys,
       (SELECT count(*) FROM candidates) - count(*) AS n_quarantined
FROM fact_rows
UNION ALL SELECT 'users', count(*), count(DISTINCT user_id), 0 FROM users_dim
UNION ALL
SELECT 'songs', count(*), count(DISTINCT song_id), (SELECT count(*) FROM staging_songs) - count(*)
FROM songs_dim
UNION ALL SELECT 'artists', count(*), count(DISTINCT artist_id), 0 FROM artists_dim
UNION ALL SELECT 'time', count(*), count(DISTINCT start_time), 0 FROM time_dim
