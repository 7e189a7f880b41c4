WITH counts AS (
    SELECT epoch_ms(ts)::DATE AS day, count(*) AS n
    FROM staging_events WHERE ts IS NOT NULL GROUP BY ALL
),
dates AS (
    SELECT day AS event_date FROM counts
    UNION SELECT unnest(generate_series(DATE '2024-12-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE
),
compared AS (
    SELECT event_date, coalesce((SELECT n FROM counts WHERE day = event_date), 0) AS n_events,
           (SELECT median(n) FROM counts WHERE event_date - day IN (7, 14, 21, 28)) AS usual_events
    FROM dates
)
SELECT *, CASE WHEN event_date NOT BETWEEN '2024-12-01' AND '2025-03-31' THEN 'unexpected'
               WHEN n_events = 0 THEN 'missing'
               WHEN usual_events IS NULL THEN 'unknown'
               WHEN n_events * 2 < usual_events THEN 'low'
               WHEN n_events > usual_events * 2 THEN 'high'
               ELSE 'normal' END AS verdict
FROM compared
