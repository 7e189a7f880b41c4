-- uses: plays
WITH moments AS (
    SELECT userid, ts, count(*) AS n, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS pause
    FROM plays
    GROUP BY userid, ts
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS spell
    FROM moments
)
SELECT userid AS user_id, min(ts) AS start_ts, max(ts) AS end_ts, sum(n)::BIGINT AS n_plays
FROM numbered
GROUP BY userid, spell
