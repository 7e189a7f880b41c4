-- uses: matched_plays
WITH placed AS (
    SELECT *, artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180 AS is_valid
    FROM matched_plays
)
SELECT if(is_valid, floor(artist_latitude / 10) * 10, NULL)::INT AS cell_latitude,
       if(is_valid, floor(artist_longitude / 10) * 10, NULL)::INT AS cell_longitude,
       count(*) AS n_plays, count(DISTINCT artist_id) AS n_artists,
       count(DISTINCT userid) AS n_listeners
FROM placed
GROUP BY ALL
