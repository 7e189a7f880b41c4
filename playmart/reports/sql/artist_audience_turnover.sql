-- uses: matched_plays
WITH audiences AS (
    SELECT artist_id, month_start, list(DISTINCT userid) AS present FROM matched_plays GROUP BY ALL
),
compared AS (
    SELECT a.*,
           coalesce(flatten(list(p.present)), []) AS ever,
           coalesce(any_value(p.present) FILTER (p.month_start + INTERVAL 1 MONTH = a.month_start), [])
               AS last_month
    FROM audiences a
    LEFT JOIN audiences p ON p.artist_id = a.artist_id AND p.month_start < a.month_start
    GROUP BY ALL
)
SELECT artist_id, month_start, len(present) AS n_listeners,
       n_listeners - len(list_intersect(present, ever)) AS n_new,
       len(list_intersect(present, last_month)) AS n_retained,
       n_listeners - n_new - n_retained AS n_returned, len(last_month) - n_retained AS n_lost
FROM compared
