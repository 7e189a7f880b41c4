SELECT play.session_id, play.ts, play.artist, play.song, user_id, distance_ms
FROM staging_events AS play
LEFT JOIN LATERAL (
    SELECT seen.userid AS user_id, abs(seen.ts - play.ts) AS distance_ms
    FROM staging_events AS seen
    WHERE seen.session_id = play.session_id AND seen.userid IS NOT NULL
      AND abs(seen.ts - play.ts) <= 1800000
    ORDER BY distance_ms, user_id
    LIMIT 1
) ON true
WHERE play.page = 'NextSong' AND play.userid IS NULL
  AND play.session_id IS NOT NULL AND play.ts IS NOT NULL
