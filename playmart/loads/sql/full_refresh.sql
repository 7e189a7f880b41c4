-- The star is derived twice, from the old and from the new staging rows.
-- uses: loaded_events, current_catalog
WITH all_events AS (
    SELECT false AS is_new, * FROM staging_events
    UNION ALL BY NAME SELECT true AS is_new, * FROM staging_events
    UNION ALL BY NAME SELECT true AS is_new, * FROM loaded_events
),
all_songs AS (
    SELECT false AS is_new, * FROM staging_songs
    UNION ALL BY NAME SELECT true AS is_new, * FROM current_catalog
),
usable_songs AS (SELECT * FROM all_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL),
facts AS (
    SELECT *, ts - ts % 1000 AS start_ms
    FROM all_events JOIN usable_songs USING (is_new)
    WHERE song = title AND artist = artist_name AND page = 'NextSong'
      AND ts IS NOT NULL AND userid IS NOT NULL
),
star (table_name, is_new, content) AS (
    SELECT 'songplays', is_new,
           json_array(start_ms, userid, level, song_id, artist_id, session_id, location, useragent)
    FROM facts
    UNION ALL
    SELECT DISTINCT 'users', is_new, json_array(userid, firstname, lastname, gender, level)
    FROM all_events WHERE userid IS NOT NULL
    QUALIFY ts = max(ts) OVER (PARTITION BY is_new, userid) AND page = 'NextSong'
    UNION ALL
    SELECT 'songs', is_new, json_array(song_id, title, artist_id, year, duration) FROM usable_songs
    UNION ALL
    SELECT DISTINCT 'artists', is_new,
           json_array(artist_id, artist_name, artist_location, artist_latitude, artist_longitude)
    FROM all_songs WHERE artist_id IS NOT NULL
    QUALIFY year = max(year) OVER (PARTITION BY is_new, artist_id)
    UNION ALL
    SELECT DISTINCT 'time', is_new, json_array(start_ms) FROM facts
),
copies AS (
    SELECT table_name, count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
    FROM star GROUP BY table_name, content
    UNION ALL SELECT unnest(['songplays', 'users', 'songs', 'artists', 'time']), 0, 0
)
SELECT table_name, sum(n_old)::BIGINT AS rows_before, sum(n_new)::BIGINT AS rows_after,
       sum(greatest(n_new - n_old, 0))::BIGINT AS rows_added,
       sum(greatest(n_old - n_new, 0))::BIGINT AS rows_removed
FROM copies
GROUP BY ALL
