WITH clients AS (
    SELECT *, regexp_extract(useragent, '^"?([^/"]+)/[^ ]+ \(([^;)]+)', ['app', 'device']) AS client
    FROM staging_events
)
SELECT nullif(client.app, '') AS app, nullif(client.device, '') AS device, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays, count(DISTINCT userid) AS n_users,
       count(*) FILTER (status >= 400) / count(*) AS error_share
FROM clients
GROUP BY ALL
