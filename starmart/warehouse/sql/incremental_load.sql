-- uses: fact_orders, dim_customer, employee_homes, first_load_accepted
-- uses: second_load_orders, second_load_customers, second_load_rows
WITH kept AS (FROM fact_orders WHERE (FROM first_load_accepted))
SELECT *, 1 AS load_run FROM kept
UNION ALL
SELECT (SELECT count(*) FROM kept) + row_number() OVER (ORDER BY order_id), order_id,
       customer_key, employee_key, (shipped_date IS NOT NULL)::INT, (shipped_date IS NULL)::INT,
       region_key, territory_key, strftime(order_date, '%Y%m%d')::INT, 2
FROM second_load_orders
LEFT JOIN (
    SELECT customer_code, customer_key FROM dim_customer WHERE (FROM first_load_accepted)
    UNION ALL SELECT customer_code, customer_key FROM second_load_customers
) USING (customer_code)
LEFT JOIN employee_homes USING (employee_code)
WHERE NOT EXISTS (FROM second_load_rows WHERE broken)
