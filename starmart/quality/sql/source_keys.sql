-- uses: text_ids
-- The natural key of every source row, as text.
SELECT 'db_orders' AS table_name, order_id::VARCHAR AS key_text FROM db_orders
UNION ALL SELECT 'db_customers', customer_id FROM db_customers
UNION ALL SELECT 'db_employees', employee_id::VARCHAR FROM db_employees
UNION ALL SELECT 'db_regions', region_id::VARCHAR FROM db_regions
UNION ALL SELECT 'db_territories', parsed::VARCHAR
          FROM db_territories LEFT JOIN text_ids ON cell_text = territory_id
UNION ALL SELECT 'db_employee_territories', employee_id || ' ' || parsed
          FROM db_employee_territories LEFT JOIN text_ids ON cell_text = territory_id
UNION ALL SELECT 'xl_orders', order_id::VARCHAR FROM xl_orders
UNION ALL SELECT 'xl_customers', parsed::VARCHAR
          FROM xl_customers LEFT JOIN text_ids ON cell_text = id
UNION ALL SELECT 'xl_employees', id::VARCHAR FROM xl_employees
