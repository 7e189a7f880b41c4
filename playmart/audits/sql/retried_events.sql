SELECT userid AS user_id, session_id, iteminsession, page, ts,
       ts - lag(ts) OVER same_content AS delay_ms
FROM (SELECT DISTINCT * FROM staging_events WHERE ts IS NOT NULL)
WINDOW same_content AS (
    PARTITION BY artist, auth, firstname, gender, iteminsession, lastname, length, level, location,
                 method, page, registration, session_id, song, status, useragent, userid
    ORDER BY ts
)
QUALIFY delay_ms <= 10000
