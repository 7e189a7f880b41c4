-- uses: loaded_events
WITH outcomes AS (
    SELECT wait_hours, epoch_ms(ts) < delivered_at - to_hours(wait_hours) AS is_late
    FROM unnest([1, 6, 12, 24, 48, 96, 168, 336]) AS waits(wait_hours)
    LEFT JOIN loaded_events ON true
)
SELECT wait_hours, count(*) FILTER (NOT is_late) AS n_in_time, count(*) FILTER (is_late) AS n_late,
       n_in_time / nullif(n_in_time + n_late, 0) AS in_time_share
FROM outcomes
GROUP BY wait_hours
