-- uses: later_order_rows, dim_order, first_load_accepted
FROM later_order_rows ANTI JOIN (FROM dim_order WHERE (FROM first_load_accepted)) USING (order_id)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source, file_name, row_no) = 1
