-- uses: plays
WITH heard AS (
    SELECT DISTINCT userid, session_id, ts, artist, song, length FROM plays
    WHERE session_id IS NOT NULL
),
rated AS (
    SELECT h.*, min(later.ts) - h.ts AS gap
    FROM heard h JOIN heard later USING (userid, session_id)
    WHERE later.ts > h.ts AND h.artist IS NOT NULL AND h.song IS NOT NULL AND h.length > 0
    GROUP BY h.userid, h.session_id, h.ts, h.artist, h.song, h.length
)
SELECT artist, song, count(*) AS n_rated, count(*) FILTER (gap < 500 * length) AS n_skipped,
       n_skipped / n_rated AS skip_rate
FROM rated
GROUP BY artist, song
