-- uses: delivered_songs
SELECT * FROM delivered_songs
UNION ALL BY NAME
SELECT * FROM staging_songs ANTI JOIN delivered_songs USING (song_id)
