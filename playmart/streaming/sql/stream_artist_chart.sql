-- uses: matched_plays
WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, epoch_ms(ts)) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start,
           artist_id
    FROM matched_plays
)
SELECT window_start, artist_id,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist_id))::INT AS place,
       count(*) AS n_plays
FROM windowed
GROUP BY window_start, artist_id
QUALIFY place <= 10
