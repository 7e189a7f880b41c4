-- One row per fact row, with all columns of its play and its catalog row.
-- uses: plays
SELECT *, epoch_ms(ts - ts % 1000) AS start_time, userid AS user_id, useragent AS user_agent
FROM plays JOIN staging_songs ON song = title AND artist = artist_name
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
