-- uses: matched_plays
WITH ranked AS (
    SELECT month_start, count(*) AS n, sum(n) OVER (PARTITION BY month_start) AS total,
           count(*) OVER (PARTITION BY month_start) AS n_artists,
           row_number() OVER chart AS place, sum(n) OVER chart AS so_far
    FROM matched_plays
    GROUP BY month_start, artist_id
    WINDOW chart AS (PARTITION BY month_start ORDER BY count(*) DESC, artist_id)
),
spread AS (
    SELECT month_start, sum(abs(a.n - b.n)) AS differences
    FROM ranked a JOIN ranked b USING (month_start)
    GROUP BY ALL
)
SELECT month_start, total::BIGINT AS n_plays, n_artists,
       min(place) FILTER (100 * so_far >= 50 * total) AS artists_for_50,
       min(place) FILTER (100 * so_far >= 80 * total) AS artists_for_80,
       differences / (2 * n_artists * total) AS gini
FROM ranked JOIN spread USING (month_start)
GROUP BY ALL
