-- Each log line that is not blank, with its first fault and its values in column order.
-- uses: log_cells
WITH objects AS (
    SELECT file_path, line_no,
           arg_min(reason, path_no) FILTER (reason IS NOT NULL) AS fault,
           arg_min(column_name, path_no) FILTER (reason IS NOT NULL) AS column_name,
           list(cell ORDER BY path_no) AS cells,
           list(number ORDER BY path_no) AS numbers
    FROM log_cells
    GROUP BY ALL
)
SELECT *, CASE WHEN cells IS NULL THEN 'malformed' ELSE fault END AS reason
FROM log_lines LEFT JOIN objects USING (file_path, line_no)
WHERE regexp_matches(line_text, '\S')
