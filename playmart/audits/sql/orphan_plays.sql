-- uses: fact_rows, users_dim, artists_dim
WITH orphans (dimension, key_value, start_time) AS (
    SELECT 'users', user_id::VARCHAR, start_time FROM fact_rows ANTI JOIN users_dim USING (user_id)
    UNION ALL
    SELECT 'artists', artist_id, start_time FROM fact_rows ANTI JOIN artists_dim USING (artist_id)
)
SELECT dimension, key_value, count(*) AS n_plays,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM orphans
GROUP BY ALL
