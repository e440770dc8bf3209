-- The extracted versions of orders in the dimension's shape, counted from both ends.
SELECT order_id, customer_id AS customer_code, 'EMP_' || employee_id AS employee_code,
       order_date::DATE AS order_date, shipped_date::DATE AS shipped_date, status_id, extracted_at,
       row_number() OVER (PARTITION BY order_id ORDER BY extracted_at) = 1 AS is_earliest,
       row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1 AS is_latest
FROM db_order_updates
