-- uses: order_view
SELECT order_id, date_value, customer_key, company, customer_city
FROM order_view WHERE company IS NULL OR customer_city IS NULL ORDER BY order_id LIMIT 200
