-- uses: plays
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, count(*) AS n_plays,
       count(*) FILTER (level = 'paid') AS n_paid_plays, count(DISTINCT userid) AS n_listeners,
       coalesce(sum(length), 0) AS play_seconds
FROM plays
GROUP BY ALL
