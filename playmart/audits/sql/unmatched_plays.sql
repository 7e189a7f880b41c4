WITH missing AS (
    SELECT artist, song, count(*) AS n_plays, count(DISTINCT userid) AS n_listeners
    FROM staging_events ANTI JOIN staging_songs ON song = title AND artist = artist_name
    WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
),
folded AS (
    SELECT lower(trim(artist_name, ' ')) AS name, lower(trim(title, ' ')) AS title
    FROM staging_songs
)
SELECT *, CASE
    WHEN EXISTS (FROM folded WHERE name = lower(trim(artist, ' ')) AND title = lower(trim(song, ' ')))
        THEN 'spelling'
    WHEN EXISTS (FROM folded WHERE name = lower(trim(artist, ' '))) THEN 'unknown_title'
    ELSE 'unknown_artist'
END AS reason
FROM missing
