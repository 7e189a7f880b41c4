WITH RECURSIVE entries AS (
    SELECT DISTINCT song_id, duration, lower(nfc_normalize(trim(title, ' '))) AS title,
           lower(nfc_normalize(trim(artist_name, ' '))) AS artist_name
    FROM staging_songs
),
links AS (
    SELECT a.song_id, b.song_id AS other
    FROM entries AS a JOIN entries AS b USING (title, artist_name)
    WHERE a.song_id != b.song_id AND abs(a.duration - b.duration) <= 2
),
reached AS (
    SELECT song_id, other FROM links
    UNION
    SELECT reached.song_id, links.other FROM reached JOIN links ON reached.other = links.song_id
)
SELECT song_id, min(other) AS canonical_id
FROM reached
GROUP BY song_id
HAVING canonical_id < song_id
