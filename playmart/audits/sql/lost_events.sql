WITH sessions AS (
    SELECT epoch_ms(min(ts))::DATE AS start_date, max(iteminsession)::BIGINT + 1 AS sent,
           sent - count(DISTINCT iteminsession) AS lost
    FROM staging_events
    WHERE userid IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND iteminsession >= 0
    GROUP BY userid, session_id
)
SELECT start_date, count(*) AS n_sessions, count(*) FILTER (lost > 0) AS n_incomplete,
       sum(sent)::BIGINT AS n_sent, sum(lost)::BIGINT AS n_lost, n_lost / n_sent AS lost_share
FROM sessions
GROUP BY start_date
