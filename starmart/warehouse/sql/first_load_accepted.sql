-- uses: first_load_rows
SELECT max(overlong) = 0 AS accepted FROM first_load_rows
