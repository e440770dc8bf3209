-- uses: dim_date, dim_region, dim_territory, dim_customer, dim_employee, dim_order
-- uses: employee_territory_bridge, fact_orders
-- Each row that a first load offers, with its number of overlong texts. The way the tables are
-- built leaves no other constraint to break.
SELECT 'dim_date' AS table_name, 0 AS overlong FROM dim_date
UNION ALL SELECT 'dim_region', len(list_filter(
    [length(region_code) > 20, length(region_name) > 100], lambda x: x)) FROM dim_region
UNION ALL SELECT 'dim_territory', len(list_filter(
    [length(territory_code) > 20, length(territory_name) > 150], lambda x: x)) FROM dim_territory
UNION ALL SELECT 'dim_customer', len(list_filter(
    [length(customer_code) > 50, length(company) > 255, length(last_name) > 100,
     length(first_name) > 100, length(city) > 100, length(state_province) > 100,
     length(country_region) > 100], lambda x: x)) FROM dim_customer
UNION ALL SELECT 'dim_employee', len(list_filter(
    [last_name, first_name, job_title, city, country_region], lambda x: length(x) > 100))
    FROM dim_employee
UNION ALL SELECT 'dim_order', coalesce(length(customer_code) > 50, false)::INT FROM dim_order
UNION ALL SELECT 'employee_territory_bridge', 0 FROM employee_territory_bridge
UNION ALL SELECT 'fact_orders', 0 FROM fact_orders
