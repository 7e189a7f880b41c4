-- uses: user_level_history
WITH moves AS (
    SELECT valid_from_ts AS ts, IF(version_no = 1, 'new', 'up') AS move
    FROM user_level_history WHERE level = 'paid'
    UNION ALL
    SELECT valid_to_ts, 'down' FROM user_level_history WHERE level = 'paid' AND NOT is_current
)
SELECT date_trunc('month', epoch_ms(ts))::DATE AS month_start,
       count(*) FILTER (move = 'new') AS n_new_paying,
       count(*) FILTER (move = 'up') AS n_upgrades,
       count(*) FILTER (move = 'down') AS n_downgrades,
       n_new_paying + n_upgrades - n_downgrades AS net_change
FROM moves
GROUP BY month_start
