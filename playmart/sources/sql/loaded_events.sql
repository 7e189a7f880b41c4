-- The good log lines as typed events, with their source.
-- uses: judged_lines
SELECT file_path, line_no, delivered_at,
       cells[1] AS artist, cells[2] AS auth, cells[3] AS firstname, cells[4] AS gender,
       TRY_CAST(numbers[5] AS INTEGER) AS iteminsession, cells[6] AS lastname,
       TRY_CAST(cells[7] AS DOUBLE) AS length, cells[8] AS level, cells[9] AS location,
       cells[10] AS method, cells[11] AS page, TRY_CAST(numbers[12] AS BIGINT) AS registration,
       TRY_CAST(numbers[13] AS BIGINT) AS session_id, cells[14] AS song,
       TRY_CAST(numbers[15] AS INTEGER) AS status, TRY_CAST(numbers[16] AS BIGINT) AS ts,
       cells[17] AS useragent, TRY_CAST(numbers[18] AS BIGINT) AS userid
FROM judged_lines
WHERE reason IS NULL
