WITH last_events AS (
    SELECT * FROM staging_events
    WHERE userid IS NOT NULL
    QUALIFY ts = max(ts) OVER (PARTITION BY userid)
)
SELECT DISTINCT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
FROM last_events
WHERE page = 'NextSong'
