-- uses: winning_orders
SELECT order_id, customer_code, employee_code, order_date, shipped_date, status_id
FROM winning_orders
