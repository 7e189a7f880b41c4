-- uses: fact_rows
WITH heard AS (
    SELECT user_id, song_id, count(*) OVER (PARTITION BY user_id) AS n_songs
    FROM fact_rows
    GROUP BY user_id, song_id
    QUALIFY n_songs >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
       count(*) / (max(a.n_songs + b.n_songs) - count(*)) AS similarity
FROM heard a JOIN heard b USING (song_id)
WHERE a.user_id < b.user_id
GROUP BY ALL
HAVING similarity >= 0.5
