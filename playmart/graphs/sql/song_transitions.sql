-- uses: track_transitions
SELECT artist, song,
       (row_number() OVER (track ORDER BY count(*) DESC, next_artist, next_song))::INT AS place,
       next_artist, next_song, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER track AS probability
FROM track_transitions
GROUP BY artist, song, next_artist, next_song
WINDOW track AS (PARTITION BY artist, song)
QUALIFY place <= 3
