SELECT DISTINCT artist_id, year, song_id, artist_name, artist_location
FROM staging_songs
WHERE artist_id IS NOT NULL
QUALIFY year = max(year) OVER (PARTITION BY artist_id)
