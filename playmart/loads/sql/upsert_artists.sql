-- uses: artists_dim, loaded_songs
WITH latest AS (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude, year
    FROM loaded_songs
    WHERE artist_id IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY year DESC, delivered_at DESC, file_path DESC) = 1
),
seen AS (SELECT artist_id, max(year) AS last_year FROM staging_songs GROUP BY ALL),
applied AS (
    SELECT * EXCLUDE (year, last_year), if(last_year IS NULL, 'inserted', 'replaced') AS action
    FROM latest LEFT JOIN seen USING (artist_id)
    WHERE last_year IS NULL OR year >= last_year
)
SELECT * FROM applied
UNION ALL SELECT *, 'kept' FROM artists_dim ANTI JOIN applied USING (artist_id)
