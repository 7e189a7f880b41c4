-- uses: delivered_songs
WITH pairs AS (
    SELECT to_json(old) AS old_row, to_json(new) AS new_row
    FROM staging_songs AS old JOIN delivered_songs AS new ON old.song_id = new.song_id
),
cells AS (
    SELECT column_name, old_row ->> column_name AS old_value, new_row ->> column_name AS new_value
    FROM pairs, unnest(json_keys(old_row)) AS names(column_name)
    WHERE column_name != 'song_id'
)
SELECT column_name, count(*) AS n_replaced_rows,
       count(*) FILTER (old_value != new_value) AS n_changed,
       count(*) FILTER (old_value IS NULL AND new_value IS NOT NULL) AS n_filled,
       count(*) FILTER (old_value IS NOT NULL AND new_value IS NULL) AS n_erased
FROM cells
GROUP BY column_name
