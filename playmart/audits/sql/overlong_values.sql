-- uses: star_width_violations
SELECT table_name, column_name, width, max_bytes, n_too_long FROM star_width_violations
