-- uses: matched_plays
WITH chart AS (
    SELECT week_start, song_id,
           (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id))::INT AS place,
           count(*) AS n_plays
    FROM matched_plays
    GROUP BY week_start, song_id
    QUALIFY place <= 40
)
SELECT c.*, min(p.place) FILTER (p.week_start = c.week_start - 7) AS previous_place,
       min(p.place) AS best_place, count(*)::INT AS weeks_on_chart
FROM chart c JOIN chart p ON p.song_id = c.song_id AND p.week_start <= c.week_start
GROUP BY ALL
