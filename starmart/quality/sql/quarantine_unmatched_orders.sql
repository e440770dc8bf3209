-- uses: fact_orders, winning_orders, dim_territory
SELECT order_id, reason,
       CASE WHEN reason = 'unknown_customer' THEN customer_code
            WHEN reason IN ('unknown_employee', 'no_territory') THEN employee_code
            WHEN reason = 'no_region' THEN territory_code END AS code,
       source
FROM (
    SELECT order_id, source, customer_code, employee_code, territory_code,
           unnest([
               CASE WHEN customer_code IS NULL THEN 'no_customer'
                    WHEN customer_key IS NULL THEN 'unknown_customer' END,
               CASE WHEN employee_code IS NULL THEN 'no_employee'
                    WHEN employee_key IS NULL THEN 'unknown_employee'
                    WHEN territory_key IS NULL THEN 'no_territory'
                    WHEN fact_orders.region_key IS NULL THEN 'no_region' END,
               CASE WHEN date_key IS NULL THEN 'no_date' END]) AS reason
    FROM fact_orders
    JOIN winning_orders USING (order_id)
    LEFT JOIN dim_territory USING (territory_key)
)
WHERE reason IS NOT NULL
