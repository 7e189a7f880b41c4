WITH dated AS (
    SELECT date_trunc('month', epoch_ms(ts))::DATE AS month_start, userid, ts, level, page
    FROM staging_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL
),
free AS (
    SELECT *, EXISTS (
        FROM dated AS later
        WHERE later.userid = event.userid
          AND later.month_start <= event.month_start + INTERVAL 1 MONTH
          AND later.ts > event.ts AND later.level = 'paid'
    ) AS pays_later
    FROM dated AS event
    WHERE level = 'free'
)
SELECT month_start, count(DISTINCT userid) AS n_free,
       count(DISTINCT userid) FILTER (page = 'Plans') AS n_saw_offer,
       count(DISTINCT userid) FILTER (page = 'Plans' AND pays_later) AS n_upgraded,
       n_upgraded / nullif(n_saw_offer, 0) AS conversion
FROM free
GROUP BY month_start
