-- The fact table without its generated key.
-- uses: matched_plays
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM matched_plays
