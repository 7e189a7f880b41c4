-- The value that each path of the path list finds in each log line that is a JSON object.
WITH event_columns (path_no, column_name, column_type, width) AS (
    VALUES (1, 'artist', 'text', 100), (2, 'auth', 'text', 15), (3, 'firstname', 'text', 20),
           (4, 'gender', 'text', 1), (5, 'iteminsession', 'int', NULL), (6, 'lastname', 'text', 20),
           (7, 'length', 'double', NULL), (8, 'level', 'text', 4), (9, 'location', 'text', 60),
           (10, 'method', 'text', 3), (11, 'page', 'text', 20), (12, 'registration', 'bigint', NULL),
           (13, 'session_id', 'bigint', NULL), (14, 'song', 'text', 200), (15, 'status', 'int', NULL),
           (16, 'ts', 'bigint', NULL), (17, 'useragent', 'text', 200), (18, 'userid', 'bigint', NULL)
),
objects AS MATERIALIZED (
    SELECT * FROM log_lines
    WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
),
cells AS (
    SELECT file_path, line_no, path_no, column_name, column_type, width,
           json_extract_string(line_text, '/' || json_path[4:-3]) AS cell,
           TRY_CAST(cell AS DECIMAL(38, 18)) AS number
    FROM objects, log_paths JOIN event_columns USING (path_no)
)
SELECT file_path, line_no, path_no, column_name, cell, number,
       CASE WHEN column_type = 'text' THEN CASE WHEN strlen(cell) > width THEN 'too_long' END
            WHEN cell IS NULL OR cell = '' THEN NULL
            WHEN NOT regexp_full_match(cell, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN 'bad_number'
            WHEN column_type = 'double' AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN NULL
            WHEN column_type = 'int' AND TRY_CAST(number AS INTEGER) = number THEN NULL
            WHEN column_type = 'bigint' AND TRY_CAST(number AS BIGINT) = number THEN NULL
            ELSE 'bad_number'
       END AS reason
FROM cells
