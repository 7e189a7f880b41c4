-- uses: loaded_events
WITH sources AS (
    SELECT true AS is_staged, * FROM staging_events
    UNION ALL BY NAME SELECT false AS is_staged, * FROM loaded_events
),
distinct_plays AS (
    SELECT userid, ts, artist, song, bool_or(is_staged) AS is_staged
    FROM sources
    WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT epoch_ms(ts)::DATE AS play_date,
       count(*) FILTER (is_staged) AS plays_before,
       count(DISTINCT userid) FILTER (is_staged) AS listeners_before,
       count(*) AS plays_after, count(DISTINCT userid) AS listeners_after
FROM distinct_plays
GROUP BY ALL
HAVING plays_after > plays_before
