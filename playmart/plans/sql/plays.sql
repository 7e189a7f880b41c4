-- The plays with a known user and time.
SELECT *, epoch_ms(ts)::DATE AS play_date,
       date_trunc('week', play_date)::DATE AS week_start,
       date_trunc('month', play_date)::DATE AS month_start
FROM staging_events
WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
