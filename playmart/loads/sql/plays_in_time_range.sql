-- uses: fact_rows
SELECT * FROM fact_rows
WHERE start_time >= TIMESTAMP '2024-12-28 18:00:00' AND start_time < TIMESTAMP '2025-01-04 06:00:00'
