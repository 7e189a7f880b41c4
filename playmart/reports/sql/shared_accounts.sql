-- uses: plays
WITH spans AS (
    SELECT userid, ts, count(DISTINCT session_id) OVER (
        PARTITION BY userid ORDER BY ts RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW) AS n
    FROM plays
),
hours AS (
    SELECT userid, count(*) AS plays, max(n) AS sessions
    FROM spans
    GROUP BY userid, date_trunc('hour', epoch_ms(ts))
)
SELECT userid AS user_id, sum(plays)::BIGINT AS n_plays, count(*) AS active_hours,
       count(*) FILTER (sessions >= 3) AS crowded_hours, max(sessions) AS peak_sessions
FROM hours
GROUP BY userid
HAVING crowded_hours > 0
