-- The good song files as staging rows, with their source.
-- uses: uncut_songs
SELECT * REPLACE (
    left(artist_id, 30) AS artist_id, left(artist_location, 200) AS artist_location,
    left(artist_name, 200) AS artist_name, left(song_id, 25) AS song_id, left(title, 200) AS title
)
FROM uncut_songs
