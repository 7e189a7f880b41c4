-- uses: plays
WITH active AS (
    SELECT userid, play_date,
           play_date - lag(play_date) OVER (PARTITION BY userid ORDER BY play_date) - 1 AS days_off
    FROM (SELECT DISTINCT userid, play_date FROM plays)
),
numbered AS (
    SELECT *, count(*) FILTER (days_off > 0) OVER (PARTITION BY userid ORDER BY play_date) AS streak
    FROM active
),
streaks AS (
    SELECT userid, count(*) AS n_days, min(play_date) AS first_day, max(days_off) AS days_off
    FROM numbered
    GROUP BY userid, streak
)
SELECT userid AS user_id, count(*)::INT AS n_streaks, max(n_days)::INT AS longest_days,
       first(first_day ORDER BY n_days DESC, first_day) AS longest_start,
       coalesce(max(days_off), 0)::INT AS longest_break_days
FROM streaks
GROUP BY userid
