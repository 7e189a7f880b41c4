-- The delivered fact rows that are not stored yet, without their generated key.
-- uses: fact_rows, loaded_events, current_catalog
WITH delivered AS (
    SELECT DISTINCT epoch_ms(ts - ts % 1000) AS start_time, userid AS user_id, level, song_id,
           artist_id, session_id, location, useragent AS user_agent
    FROM loaded_events JOIN current_catalog ON song = title AND artist = artist_name
    WHERE page = 'NextSong' AND ts IS NOT NULL AND userid IS NOT NULL
      AND song_id IS NOT NULL AND artist_id IS NOT NULL
)
SELECT * FROM delivered d
ANTI JOIN fact_rows f ON d.start_time = f.start_time AND d.user_id = f.user_id
                     AND d.song_id = f.song_id AND d.session_id IS NOT DISTINCT FROM f.session_id
