-- uses: fact_rows, songs_dim
WITH releases AS (
    SELECT song_id, max(year) AS year, max(duration) AS duration FROM songs_dim GROUP BY ALL
)
SELECT date_trunc('month', start_time)::DATE AS play_month,
       CASE WHEN year > 0 THEN year // 10 * 10 ELSE 0 END AS decade,
       count(*) AS n_plays, sum(duration) / 3600 AS play_hours
FROM fact_rows JOIN releases USING (song_id)
GROUP BY ALL
