-- One row for each time that a track was directly followed by another in a session.
-- uses: plays
WITH heard AS (
    SELECT DISTINCT userid, session_id, ts, artist, song FROM plays
    WHERE session_id IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
)
SELECT artist, song, lead(artist) OVER queue AS next_artist, lead(song) OVER queue AS next_song
FROM heard
WINDOW queue AS (PARTITION BY userid, session_id ORDER BY ts, artist, song)
QUALIFY artist <> next_artist OR song <> next_song
