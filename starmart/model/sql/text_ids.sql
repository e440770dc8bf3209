-- Each id that arrives as text with the integer it stands for.
SELECT cell_text, count(*) AS n_cells,
       try_cast(regexp_extract(cell_text, '^[\pZ\t-\r\x85]*([+-]?\d+)(\.\d+)?[\pZ\t-\r\x85]*$', 1)
                AS BIGINT) AS parsed
FROM (
    SELECT unnest([customer_id, status_id]) AS cell_text FROM xl_orders
    UNION ALL SELECT id FROM xl_customers
    UNION ALL SELECT territory_id FROM db_territories
    UNION ALL SELECT territory_id FROM db_employee_territories
)
WHERE cell_text IS NOT NULL
GROUP BY cell_text
