-- uses: plays
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS play_no, * FROM plays),
usable AS (SELECT * FROM staging_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL)
SELECT userid AS user_id, session_id, ts, song_id, artist_id,
       CASE WHEN song = title AND artist = artist_name THEN 'exact'
            WHEN song_id IS NOT NULL THEN 'cleaned'
            ELSE 'none'
       END AS match_kind
FROM numbered
LEFT JOIN usable
    ON lower(nfc_normalize(trim(song, ' '))) = lower(nfc_normalize(trim(title, ' ')))
   AND lower(nfc_normalize(trim(artist, ' '))) = lower(nfc_normalize(trim(artist_name, ' ')))
QUALIFY row_number() OVER (
    PARTITION BY play_no
    ORDER BY match_kind <> 'exact', abs(duration - length) NULLS LAST, song_id, artist_id) = 1
