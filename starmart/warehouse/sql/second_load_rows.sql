-- uses: first_load_rows, first_load_accepted, second_load_customers, second_load_orders
-- Each row but the days and facts that a second load offers, and whether its text is too long.
SELECT table_name, overlong > 0 AS broken
FROM first_load_rows
WHERE NOT (FROM first_load_accepted)
  AND table_name IN ('dim_region', 'dim_territory', 'dim_employee', 'employee_territory_bridge')
UNION ALL
SELECT 'dim_customer', length(customer_code) > 50 OR length(company) > 255 OR greatest(
           length(last_name), length(first_name), length(city), length(state_province),
           length(country_region)) > 100
FROM second_load_customers
UNION ALL
SELECT 'dim_order', length(customer_code) > 50 FROM second_load_orders
