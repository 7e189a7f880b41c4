WITH moments AS (
    SELECT userid, ts, max(level) AS level FROM staging_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT * FROM moments
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts)
)
SELECT userid AS user_id, (row_number() OVER history)::INT AS version_no, level,
       ts AS valid_from_ts, lead(ts) OVER history AS valid_to_ts, valid_to_ts IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY userid ORDER BY ts)
