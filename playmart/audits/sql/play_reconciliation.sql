WITH staged AS MATERIALIZED (
    SELECT row_number() OVER () AS play_no, * FROM staging_events WHERE page = 'NextSong'
),
pairs AS (
    SELECT play_no, epoch_ms(ts)::DATE AS play_date, title IS NOT NULL AS is_matched,
           ts IS NOT NULL AND userid IS NOT NULL AND song_id IS NOT NULL
               AND artist_id IS NOT NULL AS is_complete
    FROM staged LEFT JOIN staging_songs ON song = title AND artist = artist_name
)
SELECT play_date, count(DISTINCT play_no) AS n_staged,
       count(*) FILTER (NOT is_matched) AS n_unmatched,
       count(*) - count(DISTINCT play_no) AS n_extra,
       count(*) FILTER (is_matched AND NOT is_complete) AS n_quarantined,
       count(*) FILTER (is_complete) AS n_fact,
       count(DISTINCT play_no) FILTER (is_matched) / count(DISTINCT play_no) AS match_rate
FROM pairs
GROUP BY ALL
