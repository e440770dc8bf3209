-- uses: source_tables, source_keys
SELECT table_name, count(copies) AS n_rows, n_rows - count(key_text) AS null_keys,
       count(DISTINCT key_text) FILTER (copies > 1) AS repeated_keys,
       count(key_text) - count(DISTINCT key_text) AS extra_rows,
       null_keys = 0 AND repeated_keys = 0 AS passed
FROM source_tables
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, key_text) AS copies FROM source_keys)
    USING (table_name)
GROUP BY table_name
