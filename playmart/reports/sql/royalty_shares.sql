-- uses: matched_plays
WITH paid AS (
    SELECT month_start, artist_id,
           1 / count(*) OVER (PARTITION BY month_start, userid) AS fee
    FROM matched_plays
    WHERE level = 'paid'
)
SELECT month_start, artist_id, count(*) AS n_plays,
       count(*) / sum(count(*)) OVER whole_month AS pooled_share,
       sum(fee) / sum(sum(fee)) OVER whole_month AS listener_share
FROM paid
GROUP BY month_start, artist_id
WINDOW whole_month AS (PARTITION BY month_start)
