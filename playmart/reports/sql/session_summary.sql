SELECT userid AS user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays,
       count(DISTINCT artist) FILTER (page = 'NextSong') AS n_artists,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS play_seconds,
       last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM (SELECT DISTINCT * FROM staging_events)
WHERE userid IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY userid, session_id
