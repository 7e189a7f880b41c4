WITH cells AS (
    SELECT 'staging_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_songs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_songs)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'staging_events' AS table_name, column_name, column_type != 'VARCHAR' AS is_number
    FROM (DESCRIBE staging_events)
    UNION ALL
    SELECT 'staging_songs', column_name, column_type != 'VARCHAR' FROM (DESCRIBE staging_songs)
)
SELECT table_name, column_name, count(cells.table_name) AS n_rows, n_rows - count(cell) AS n_null,
       count(DISTINCT cell) AS n_distinct,
       if(is_number, NULL, count(*) FILTER (cell = '')) AS n_empty,
       if(is_number, NULL, max(strlen(cell)))::INT AS max_bytes,
       if(is_number, min(TRY_CAST(cell AS DOUBLE)), NULL) AS min_value,
       if(is_number, max(TRY_CAST(cell AS DOUBLE)), NULL) AS max_value
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_number
