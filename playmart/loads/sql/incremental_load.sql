-- uses: build_star_schema, merged_plays, upsert_users, upsert_songs, upsert_artists
WITH outcome (table_name, key, action) AS (
    SELECT 'songplays', NULL, 'kept' FROM fact_rows
    UNION ALL SELECT 'songplays', (row_number() OVER ())::VARCHAR, 'inserted' FROM merged_plays
    UNION ALL SELECT 'users', user_id::VARCHAR, action FROM upsert_users
    UNION ALL SELECT 'songs', song_id, action FROM upsert_songs
    UNION ALL SELECT 'artists', artist_id, action FROM upsert_artists
    UNION ALL SELECT 'time', NULL, 'kept' FROM time_dim
    UNION ALL
    SELECT DISTINCT 'time', start_time::VARCHAR, 'inserted'
    FROM merged_plays ANTI JOIN time_dim USING (start_time)
)
SELECT table_name, n_rows AS rows_before, count(action) AS rows_after,
       count(DISTINCT key) FILTER (action = 'inserted') AS keys_added,
       count(DISTINCT key) FILTER (action = 'replaced') AS keys_replaced
FROM build_star_schema LEFT JOIN outcome USING (table_name)
GROUP BY ALL
