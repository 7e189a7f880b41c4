-- uses: fact_rows, songs_dim
WITH decades AS (
    SELECT song_id, if(max(year) > 0, max(year) // 10 * 10, 0) AS decade FROM songs_dim GROUP BY ALL
)
SELECT decade, count(DISTINCT d.song_id) AS n_songs, count(DISTINCT f.song_id) AS n_played_songs,
       count(f.song_id) AS n_plays, n_played_songs / n_songs AS played_share
FROM decades d LEFT JOIN fact_rows f ON f.song_id = d.song_id
GROUP BY decade
