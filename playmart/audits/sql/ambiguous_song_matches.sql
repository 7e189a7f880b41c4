WITH shared AS (
    SELECT title, artist_name, count(*) AS n_catalog_rows, count(DISTINCT song_id) AS n_song_ids,
           count(DISTINCT artist_id) AS n_artist_ids
    FROM staging_songs
    WHERE title IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
),
counted AS (
    SELECT shared.*, count(song) AS n_plays
    FROM shared
    LEFT JOIN staging_events ON song = title AND artist = artist_name AND page = 'NextSong'
    GROUP BY ALL
)
SELECT *, n_plays * (n_catalog_rows - 1) AS extra_pairs FROM counted
