-- uses: fact_orders, dim_employee, text_ids
SELECT order_id, customer_key, employee_key, orders_delivered, orders_not_delivered,
       territory.region_id AS source_region_id, assigned.parsed AS source_territory_id, date_key
FROM fact_orders
LEFT JOIN dim_employee USING (employee_key)
LEFT JOIN db_employee_territories serves ON employee_code = 'EMP_' || serves.employee_id
LEFT JOIN text_ids assigned ON assigned.cell_text = serves.territory_id
LEFT JOIN (FROM db_territories JOIN text_ids ON cell_text = territory_id) territory
       ON territory.parsed = assigned.parsed
