-- uses: union_orders
SELECT * FROM union_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source, file_name, row_no) = 1
