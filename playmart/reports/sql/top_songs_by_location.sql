-- uses: matched_plays
WITH counts AS (
    SELECT location, song_id, count(*) AS n_plays FROM matched_plays WHERE location <> '' GROUP BY ALL
)
SELECT location, song_id,
       (row_number() OVER (PARTITION BY location ORDER BY n_plays DESC, song_id))::INT AS place,
       n_plays, n_plays / sum(n_plays) OVER (PARTITION BY location) AS local_share,
       local_share / (sum(n_plays) OVER (PARTITION BY song_id) / sum(n_plays) OVER ()) AS lift
FROM counts
QUALIFY place <= 10
