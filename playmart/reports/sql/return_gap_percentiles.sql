-- uses: plays
WITH gaps AS (
    SELECT min(month_start) AS month_start,
           min(ts) - lag(min(ts)) OVER (PARTITION BY userid ORDER BY min(ts)) AS gap
    FROM plays
    WHERE session_id IS NOT NULL
    GROUP BY userid, session_id
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY month_start ORDER BY gap) AS at_or_below,
           count(*) OVER (PARTITION BY month_start) AS n_gaps
    FROM gaps
    WHERE gap IS NOT NULL
)
SELECT month_start, n_gaps,
       min(gap) FILTER (100 * at_or_below >= 50 * n_gaps) AS p50_ms,
       min(gap) FILTER (100 * at_or_below >= 90 * n_gaps) AS p90_ms,
       min(gap) FILTER (100 * at_or_below >= 99 * n_gaps) AS p99_ms
FROM ranked
GROUP BY ALL
