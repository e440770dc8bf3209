-- uses: fact_orders, dim_date, dim_customer, dim_employee, dim_territory, dim_region
SELECT fact_orders.*, date_value, year, month, month_name, day_of_week, is_weekend,
       company, customer.city AS customer_city, customer.country_region,
       employee.first_name AS emp_first, employee.last_name AS emp_last, territory_name, region_name
FROM fact_orders
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_customer customer USING (customer_key)
LEFT JOIN dim_employee employee USING (employee_key)
LEFT JOIN dim_territory USING (territory_key)
LEFT JOIN dim_region ON dim_region.region_key = dim_territory.region_key
