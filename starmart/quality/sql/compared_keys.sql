-- uses: source_keys
SELECT here.table_name[4:] AS table_name, here.table_name[:2] AS source, key_text,
       count(DISTINCT here.table_name) OVER (PARTITION BY here.table_name[4:], key_text) = 1
           AS only_here
FROM source_keys here
WHERE here.table_name[4:] IN ('orders', 'customers', 'employees')
