-- uses: compared_keys
SELECT table_name, source, key_text, count(*) AS n_rows
FROM compared_keys WHERE only_here AND key_text IS NOT NULL GROUP BY table_name, source, key_text
