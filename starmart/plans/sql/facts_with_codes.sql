-- uses: fact_orders, dim_customer, dim_employee, dim_territory, dim_region
SELECT order_id, fact_key, date_key, orders_delivered, customer_code, company, employee_code,
       territory_code, region_code
FROM fact_orders
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_employee USING (employee_key)
LEFT JOIN dim_region USING (region_key)
LEFT JOIN dim_territory USING (territory_key)
