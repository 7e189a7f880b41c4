SELECT epoch_ms(ts - ts % 1000) AS start_time, userid AS user_id, level, song_id, artist_id,
       session_id, location, useragent AS user_agent,
       concat_ws(',', CASE WHEN ts IS NULL THEN 'start_time' END,
                      CASE WHEN userid IS NULL THEN 'user_id' END,
                      CASE WHEN song_id IS NULL THEN 'song_id' END,
                      CASE WHEN artist_id IS NULL THEN 'artist_id' END) AS missing
FROM staging_events JOIN staging_songs ON song = title AND artist = artist_name
WHERE page = 'NextSong' AND missing != ''
