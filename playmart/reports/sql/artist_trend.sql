-- uses: matched_plays
WITH weekly AS (SELECT artist_id, week_start, count(*) AS n_plays FROM matched_plays GROUP BY ALL)
SELECT w.*, w.n_plays / sum(w.n_plays) OVER (PARTITION BY w.week_start) AS share,
       (rank() OVER (PARTITION BY w.week_start ORDER BY w.n_plays DESC))::INT AS week_rank,
       coalesce(p.n_plays, 0) AS previous_plays, w.n_plays - previous_plays AS play_change
FROM weekly w LEFT JOIN weekly p ON p.artist_id = w.artist_id AND p.week_start = w.week_start - 7
