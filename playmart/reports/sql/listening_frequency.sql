-- uses: fact_rows
SELECT user_id, count(*) AS n_plays, count(DISTINCT session_id) AS n_sessions,
       count(DISTINCT start_time::DATE) AS active_days, min(start_time) AS first_play,
       max(start_time) AS last_play, n_plays / active_days AS plays_per_active_day
FROM fact_rows
GROUP BY user_id
