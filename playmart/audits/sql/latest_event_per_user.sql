SELECT DISTINCT userid AS user_id, ts AS last_ts, page, level
FROM staging_events
WHERE userid IS NOT NULL
QUALIFY ts = max(ts) OVER (PARTITION BY userid)
