-- uses: matched_plays
WITH daily AS (SELECT play_date, artist_id, count(*) AS n FROM matched_plays GROUP BY ALL),
sums AS (
    SELECT d.play_date, artist_id,
           sum(if(d.play_date - p.play_date < 7, p.n, 0))::BIGINT AS recent_plays,
           sum(if(d.play_date - p.play_date >= 7, p.n, 0))::BIGINT AS earlier_plays
    FROM daily d JOIN daily p USING (artist_id)
    WHERE d.play_date - p.play_date BETWEEN 0 AND 34
    GROUP BY ALL
),
lifts AS (SELECT *, (recent_plays + 1) / (earlier_plays / 4 + 1) AS lift FROM sums)
SELECT play_date, artist_id,
       (row_number() OVER (PARTITION BY play_date ORDER BY lift DESC, artist_id))::INT AS place,
       recent_plays, earlier_plays, lift
FROM lifts
QUALIFY place <= 10
