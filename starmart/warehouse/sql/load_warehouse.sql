-- uses: warehouse_tables, first_load_rows, first_load_accepted
SELECT table_name, count(overlong) AS rows_offered,
       CASE WHEN (FROM first_load_accepted) THEN rows_offered ELSE 0 END AS rows_inserted,
       0::BIGINT AS rows_inserted_again,
       CASE WHEN (FROM first_load_accepted) THEN rows_offered ELSE 0 END AS rows_stored
FROM warehouse_tables LEFT JOIN first_load_rows USING (table_name)
GROUP BY table_name
