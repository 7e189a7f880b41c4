-- uses: fact_rows
WITH sizes AS (
    SELECT 'song_id' AS key_name, count(*) AS n FROM fact_rows GROUP BY song_id
    UNION ALL SELECT 'artist_id', count(*) FROM fact_rows GROUP BY artist_id
    UNION ALL SELECT 'user_id', count(*) FROM fact_rows GROUP BY user_id
    UNION ALL SELECT 'session_id', count(*) FROM fact_rows GROUP BY session_id
    UNION ALL SELECT 'location', count(*) FROM fact_rows GROUP BY location
)
SELECT key_name, count(*) AS n_values, max(n) AS top_rows, max(n) / sum(n) AS top_share,
       (sum(n) // max(n))::BIGINT AS max_even_buckets
FROM sizes
GROUP BY key_name
