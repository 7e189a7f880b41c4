-- uses: fact_rows, users_dim, songs_dim, artists_dim
WITH widths (table_name, column_name, width) AS (
    VALUES ('songplays', 'level', 4), ('songplays', 'song_id', 25), ('songplays', 'artist_id', 30),
           ('songplays', 'location', 60), ('songplays', 'user_agent', 200),
           ('users', 'first_name', 20), ('users', 'last_name', 20), ('users', 'gender', 1),
           ('users', 'level', 4),
           ('songs', 'song_id', 25), ('songs', 'title', 200), ('songs', 'artist_id', 30),
           ('artists', 'artist_id', 50), ('artists', 'name', 200), ('artists', 'location', 200)
),
cells (table_name, column_name, cell) AS (
    SELECT 'songplays', unnest(['level', 'song_id', 'artist_id', 'location', 'user_agent']),
           unnest([level, song_id, artist_id, location, user_agent])
    FROM fact_rows
    UNION ALL
    SELECT 'users', unnest(['first_name', 'last_name', 'gender', 'level']),
           unnest([first_name, last_name, gender, level])
    FROM users_dim
    UNION ALL
    SELECT 'songs', unnest(['song_id', 'title', 'artist_id']), unnest([song_id, title, artist_id])
    FROM songs_dim
    UNION ALL
    SELECT 'artists', unnest(['artist_id', 'name', 'location']), unnest([artist_id, name, location])
    FROM artists_dim
),
measured AS (
    SELECT table_name, column_name, width, count(cell) AS n_values,
           count(*) FILTER (strlen(cell) > width) AS n_too_long,
           count(*) FILTER (length(cell) > width) AS n_over_chars,
           max(strlen(cell))::INT AS max_bytes
    FROM widths LEFT JOIN cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT *, max(n_too_long) OVER (PARTITION BY table_name) = 0 AS table_fits FROM measured
