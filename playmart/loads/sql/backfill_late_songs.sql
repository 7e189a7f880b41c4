-- uses: plays, delivered_songs
WITH waiting AS (
    SELECT * FROM plays ANTI JOIN staging_songs ON song = title AND artist = artist_name
)
SELECT epoch_ms(ts - ts % 1000) AS start_time, userid AS user_id, level, song_id, artist_id,
       session_id, location, useragent AS user_agent
FROM waiting JOIN delivered_songs ON song = title AND artist = artist_name
