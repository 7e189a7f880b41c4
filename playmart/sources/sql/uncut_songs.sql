-- The good song files as typed rows, before their text is cut.
WITH objects AS MATERIALIZED (
    SELECT * FROM song_files
    WHERE CASE WHEN json_valid(file_text) THEN json_type(file_text) = 'OBJECT' END
),
texts AS (
    SELECT file_path, delivered_at,
           file_text ->> 'artist_id' AS artist_id,
           file_text ->> 'artist_location' AS artist_location,
           file_text ->> 'artist_name' AS artist_name,
           file_text ->> 'song_id' AS song_id,
           file_text ->> 'title' AS title,
           json_extract_string(file_text, ['num_songs', 'year']) AS wholes,
           json_extract_string(file_text, ['artist_latitude', 'artist_longitude', 'duration']) AS reals
    FROM objects
)
SELECT file_path, delivered_at,
       TRY_CAST(wholes[1] AS INTEGER) AS num_songs, artist_id,
       TRY_CAST(reals[1] AS DOUBLE) AS artist_latitude,
       TRY_CAST(reals[2] AS DOUBLE) AS artist_longitude,
       artist_location, artist_name, song_id, title,
       TRY_CAST(reals[3] AS DOUBLE) AS duration, TRY_CAST(wholes[2] AS INTEGER) AS year
FROM texts
WHERE [] = [v FOR v IN wholes || reals
            IF v <> '' AND NOT regexp_full_match(v, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')]
  AND [] = [v FOR v IN wholes
            IF v <> '' AND (TRY_CAST(v AS INTEGER) = TRY_CAST(v AS DOUBLE)) IS NOT TRUE]
  AND [] = [v FOR v IN reals IF v <> '' AND isfinite(TRY_CAST(v AS DOUBLE)) IS NOT TRUE]
