-- uses: matched_plays
WITH heard AS (
    SELECT artist_id, userid, session_id, count(*) OVER (PARTITION BY artist_id) AS n_sessions
    FROM matched_plays
    WHERE session_id IS NOT NULL
    GROUP BY artist_id, userid, session_id
),
pairs AS (
    SELECT a.artist_id, b.artist_id AS related_artist_id, count(*) AS n_shared,
           count(*) / (max(a.n_sessions + b.n_sessions) - count(*)) AS similarity
    FROM heard a JOIN heard b USING (userid, session_id)
    WHERE a.artist_id <> b.artist_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT artist_id, related_artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, related_artist_id))::INT
           AS place,
       n_shared, similarity
FROM pairs
QUALIFY place <= 10
