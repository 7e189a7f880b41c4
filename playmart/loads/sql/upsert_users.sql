-- uses: users_dim, loaded_events
WITH last_plays AS (
    SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts
    FROM loaded_events
    WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid ORDER BY ts DESC, level DESC NULLS LAST, firstname DESC NULLS LAST,
                                     lastname DESC NULLS LAST, gender DESC NULLS LAST) = 1
),
seen AS (
    SELECT userid AS user_id, max(ts) AS last_ts FROM staging_events
    WHERE userid IN (SELECT user_id FROM users_dim) GROUP BY ALL
),
applied AS (
    SELECT * EXCLUDE (ts, last_ts), if(last_ts IS NULL, 'inserted', 'replaced') AS action
    FROM last_plays LEFT JOIN seen USING (user_id)
    WHERE last_ts IS NULL OR ts >= last_ts
)
SELECT * FROM applied
UNION ALL SELECT *, 'kept' FROM users_dim ANTI JOIN applied USING (user_id)
