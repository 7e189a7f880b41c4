-- uses: songs_dim, delivered_songs
SELECT song_id, title, artist_id, year, duration,
       if(song_id IN (SELECT song_id FROM songs_dim), 'replaced', 'inserted') AS action
FROM delivered_songs
UNION ALL SELECT *, 'kept' FROM songs_dim ANTI JOIN delivered_songs USING (song_id)
