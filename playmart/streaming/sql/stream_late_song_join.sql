-- uses: loaded_events, loaded_songs
SELECT e.file_path AS log_file, line_no, s.file_path AS song_file,
       epoch_ms(ts - ts % 1000) AS start_time, userid AS user_id, song_id, artist_id,
       greatest(epoch_us(s.delivered_at) - epoch_us(e.delivered_at), 0) // 1000000 AS wait_seconds
FROM loaded_events e JOIN loaded_songs s ON song = title AND artist = artist_name
WHERE page = 'NextSong' AND s.delivered_at <= e.delivered_at + INTERVAL 168 HOURS
  AND ts IS NOT NULL AND userid IS NOT NULL AND song_id IS NOT NULL AND artist_id IS NOT NULL
