-- uses: dim_date, dim_customer, dim_employee, dim_order, dim_region, dim_territory
-- uses: fact_orders_staged
SELECT 'dim_date' AS table_name, count(*) AS n_rows, 9 AS n_columns,
       count(DISTINCT date_key) AS n_keys
FROM dim_date
UNION ALL SELECT 'dim_customer', count(*), 8, count(DISTINCT customer_code) FROM dim_customer
UNION ALL SELECT 'dim_employee', count(*), 7, count(DISTINCT employee_code) FROM dim_employee
UNION ALL SELECT 'dim_order', count(*), 6, count(DISTINCT order_id) FROM dim_order
UNION ALL SELECT 'dim_region', count(*), 3, count(DISTINCT region_code) FROM dim_region
UNION ALL SELECT 'dim_territory', count(*), 4, count(DISTINCT territory_code) FROM dim_territory
UNION ALL SELECT 'fact_orders_staged', count(*), 8, count(DISTINCT order_id) FROM fact_orders_staged
