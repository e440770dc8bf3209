-- uses: check_source_keys
SELECT table_name, n_rows, count(*)::INT AS n_columns
FROM check_source_keys JOIN information_schema.columns USING (table_name)
GROUP BY table_name, n_rows
