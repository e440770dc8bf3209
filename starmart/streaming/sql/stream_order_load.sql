-- uses: order_versions, dim_order, dim_customer, employee_homes
SELECT order_id, customer_key, employee_key, (shipped_date IS NOT NULL)::INT AS orders_delivered,
       (shipped_date IS NULL)::INT AS orders_not_delivered, region_key, territory_key,
       strftime(order_date, '%Y%m%d')::INT AS date_key, extracted_at
FROM order_versions
ANTI JOIN dim_order USING (order_id)
LEFT JOIN dim_customer USING (customer_code)
LEFT JOIN employee_homes USING (employee_code)
WHERE is_earliest
