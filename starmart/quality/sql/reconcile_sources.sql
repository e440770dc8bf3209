-- uses: compared_keys
SELECT table_name, source, count(only_here) AS n_rows, count(*) FILTER (only_here) AS n_only_here
FROM (
    SELECT unnest(['orders', 'customers', 'employees']) AS table_name, source
    FROM (VALUES ('db'), ('xl')) sources(source)
)
LEFT JOIN compared_keys USING (table_name, source)
GROUP BY table_name, source
