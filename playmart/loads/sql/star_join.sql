-- uses: songplays_wide
SELECT release_year, gender, weekday, level, count(*) AS n_plays,
       count(DISTINCT user_id) AS n_listeners
FROM songplays_wide
GROUP BY ALL
