-- The latest file of each delivered song that has both ids.
-- uses: loaded_songs
SELECT * EXCLUDE (file_path, delivered_at)
FROM loaded_songs
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY delivered_at DESC, file_path DESC) = 1
