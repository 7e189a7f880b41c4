WITH texts (feed, file_path, line_no, text) AS (
    SELECT 'events', file_path, line_no, line_text FROM log_lines
    UNION ALL SELECT 'songs', file_path, 1, file_text FROM song_files
),
objects AS MATERIALIZED (
    SELECT * FROM texts WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
),
events AS (
    SELECT *, json_extract_string(text, ['$.userId', '$.trial.ts']) AS cells,
           [TRY_CAST(TRY_CAST(v AS DECIMAL(38, 18)) AS BIGINT) FOR v IN cells] AS numbers
    FROM objects
    WHERE feed = 'events'
)
SELECT feed, file_path, line_no, numbers[1] AS userid, text ->> '$.trial.arm' AS trial_arm,
       numbers[2] AS trial_ts
FROM events
WHERE [] = [v FOR v IN cells IF v <> '' AND (
    NOT regexp_full_match(v, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
    OR (TRY_CAST(TRY_CAST(v AS DECIMAL(38, 18)) AS BIGINT) = TRY_CAST(v AS DECIMAL(38, 18)))
       IS NOT TRUE)]
UNION ALL BY NAME
SELECT feed, file_path, line_no, text ->> '$.song_id' AS song_id,
       text ->> '$.album.title' AS album_title, text ->> '$.album.tags[0]' AS first_tag
FROM objects
WHERE feed = 'songs'
