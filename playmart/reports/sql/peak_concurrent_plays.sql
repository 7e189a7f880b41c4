WITH spans AS (
    SELECT ts, ts + floor(length) * 1000 AS end_ts FROM staging_events
    WHERE page = 'NextSong' AND ts IS NOT NULL AND length >= 1
),
moments AS (
    SELECT m.ts, count(*) FILTER (s.ts = m.ts) AS n_started, count(*) AS playing
    FROM (SELECT DISTINCT ts FROM spans) m JOIN spans s ON s.ts <= m.ts AND m.ts < s.end_ts
    GROUP BY ALL
)
SELECT epoch_ms(ts)::DATE AS play_date, sum(n_started)::BIGINT AS n_started,
       max(playing) AS peak_plays, first(ts ORDER BY playing DESC, ts) AS peak_ts
FROM moments
GROUP BY ALL
