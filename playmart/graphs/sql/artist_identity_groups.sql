WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM staging_songs
    WHERE artist_id IS NOT NULL
),
reach (artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT reach.artist_id, b.artist_id
    FROM reach JOIN credits a ON a.artist_id = other_id JOIN credits b ON b.name = a.name
)
SELECT artist_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size
FROM reach
GROUP BY ALL
