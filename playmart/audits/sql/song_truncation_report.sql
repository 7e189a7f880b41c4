-- uses: uncut_songs
WITH texts AS (
    SELECT file_path,
           unnest(['artist_id', 'song_id', 'artist_location', 'artist_name', 'title']) AS column_name,
           unnest([artist_id, song_id, artist_location, artist_name, title]) AS content,
           unnest([30, 25, 200, 200, 200]) AS width
    FROM uncut_songs
)
SELECT file_path, column_name, length(content)::INT AS n_chars, strlen(content)::INT AS n_bytes,
       left(content, width) AS kept_text
FROM texts
WHERE length(content) > width
