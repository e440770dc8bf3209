-- uses: fact_orders, dim_order, dim_customer, order_versions, db_customer_versions
-- uses: employee_homes, first_load_accepted
WITH new_customers AS (
    FROM db_customer_versions
    WHERE extracted_at IS NOT NULL AND (
        length(customer_code) > 50 OR length(company) > 255 OR greatest(
            length(last_name), length(first_name), length(city), length(state_province),
            length(country_region)) > 100) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY extracted_at DESC) = 1
),
new_orders AS (
    FROM order_versions WHERE (length(customer_code) > 50) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
),
merged_customers AS (
    SELECT customer_code, customer_key, company
    FROM dim_customer ANTI JOIN new_customers USING (customer_code)
    UNION ALL
    SELECT customer_code,
           coalesce(customer_key, (SELECT count(*) FROM dim_customer)
               + row_number() OVER (PARTITION BY customer_key ORDER BY customer_code)),
           new_customers.company
    FROM new_customers LEFT JOIN dim_customer USING (customer_code)
),
resolved AS (
    SELECT coalesce(old_key, (SELECT count(*) FROM fact_orders)
               + row_number() OVER (PARTITION BY old_key ORDER BY order_id)) AS fact_key,
           order_id, customer_key, employee_key,
           (shipped_date IS NOT NULL)::INT AS orders_delivered,
           (shipped_date IS NULL)::INT AS orders_not_delivered,
           region_key, territory_key, strftime(order_date, '%Y%m%d')::INT AS date_key, company
    FROM (FROM dim_order ANTI JOIN new_orders USING (order_id) UNION ALL BY NAME FROM new_orders)
    LEFT JOIN merged_customers USING (customer_code)
    LEFT JOIN employee_homes USING (employee_code)
    LEFT JOIN (SELECT order_id, fact_key AS old_key FROM fact_orders) USING (order_id)
),
changed AS (SELECT * EXCLUDE (company) FROM resolved EXCEPT FROM fact_orders)
SELECT *,
       CASE WHEN order_id NOT IN (SELECT order_id FROM fact_orders) THEN 'inserted'
            WHEN order_id IN (SELECT order_id FROM changed) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM resolved
WHERE (FROM first_load_accepted)
