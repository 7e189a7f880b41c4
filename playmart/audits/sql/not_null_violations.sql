WITH candidates AS (
    SELECT * FROM staging_events JOIN staging_songs ON song = title AND artist = artist_name
    WHERE page = 'NextSong'
),
counts (table_name, column_name, n_candidates, n_values) AS (
    SELECT 'songplays', 'start_time', count(*), count(ts) FROM candidates
    UNION ALL SELECT 'songplays', 'user_id', count(*), count(userid) FROM candidates
    UNION ALL SELECT 'songplays', 'song_id', count(*), count(song_id) FROM candidates
    UNION ALL SELECT 'songplays', 'artist_id', count(*), count(artist_id) FROM candidates
    UNION ALL SELECT 'songs', 'song_id', count(*), count(song_id) FROM staging_songs
    UNION ALL SELECT 'songs', 'artist_id', count(*), count(artist_id) FROM staging_songs
)
SELECT table_name, column_name, n_candidates, n_candidates - n_values AS n_null,
       bool_and(n_values = n_candidates) OVER (PARTITION BY table_name) AS insert_allowed
FROM counts
