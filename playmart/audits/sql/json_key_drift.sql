WITH texts (feed, delivered_at, content) AS (
    SELECT 'events', delivered_at, line_text FROM log_lines
    UNION ALL SELECT 'songs', delivered_at, file_text FROM song_files
),
objects AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY feed) AS n_objects FROM texts
    WHERE CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' END
),
entries AS (
    SELECT feed, delivered_at, n_objects, unnest(json_keys(content)) AS json_key,
           unnest(json_type(content, '$.*')) AS kind
    FROM objects
),
bound (feed, json_key, is_bound) AS (
    SELECT 'events', json_path[4:-3], true FROM log_paths
    UNION
    SELECT 'songs', unnest(['num_songs', 'artist_id', 'artist_latitude', 'artist_longitude',
                            'artist_location', 'artist_name', 'song_id', 'title', 'duration',
                            'year']), true
)
SELECT feed, json_key, count(is_bound) > 0 AS is_bound,
       count(*) FILTER (kind = 'VARCHAR') AS n_string,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
       count(*) FILTER (kind = 'NULL') AS n_null,
       count(*) FILTER (kind IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other,
       max(n_objects) - count(*) AS n_missing, min(delivered_at) AS first_delivered_at
FROM entries LEFT JOIN bound USING (feed, json_key)
GROUP BY feed, json_key
