-- uses: union_orders, winning_orders
SELECT DISTINCT a.file_name, a.row_no, a.order_id,
       CASE WHEN a.order_id IS NULL THEN 'no_id'
            WHEN b.source = 'db' THEN 'in_database' ELSE 'repeated' END AS reason,
       CASE WHEN a.order_id IS NOT NULL THEN concat_ws(',',
           CASE WHEN a.customer_code IS DISTINCT FROM b.customer_code THEN 'customer_code' END,
           CASE WHEN a.employee_code IS DISTINCT FROM b.employee_code THEN 'employee_code' END,
           CASE WHEN a.order_date IS DISTINCT FROM b.order_date THEN 'order_date' END,
           CASE WHEN a.shipped_date IS DISTINCT FROM b.shipped_date THEN 'shipped_date' END,
           CASE WHEN a.status_id IS DISTINCT FROM b.status_id THEN 'status_id' END) END AS differing
FROM union_orders a LEFT JOIN winning_orders b USING (order_id)
WHERE a.source = 'xl'
  AND (a.file_name IS DISTINCT FROM b.file_name OR a.row_no IS DISTINCT FROM b.row_no)
