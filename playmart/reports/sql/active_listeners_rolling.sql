-- uses: plays
WITH active AS (
    SELECT DISTINCT userid, play_date AS seen, min(play_date) OVER (PARTITION BY userid) AS first_seen
    FROM plays
)
SELECT play_date, count(DISTINCT userid) FILTER (seen = play_date) AS daily_listeners,
       count(DISTINCT userid) FILTER (seen > play_date - 7) AS weekly_listeners,
       count(DISTINCT userid) AS monthly_listeners,
       count(DISTINCT userid) FILTER (first_seen = play_date) AS new_listeners,
       daily_listeners / monthly_listeners AS stickiness
FROM (SELECT DISTINCT play_date FROM plays) JOIN active ON seen BETWEEN play_date - 29 AND play_date
GROUP BY play_date
