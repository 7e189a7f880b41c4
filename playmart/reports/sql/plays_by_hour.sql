-- uses: fact_rows, time_dim
SELECT weekday, hour, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM fact_rows JOIN time_dim USING (start_time)
GROUP BY ALL
