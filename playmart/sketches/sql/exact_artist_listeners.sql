-- uses: matched_plays
SELECT artist_id, period, count(*) AS n_plays, count(DISTINCT userid) AS n_listeners
FROM (SELECT *, unnest([strftime(play_date, '%Y-%m'), 'all']) AS period FROM matched_plays)
GROUP BY ALL
