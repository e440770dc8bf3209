-- uses: dim_order, order_versions
SELECT order_id,
       concat_ws(',',
           CASE WHEN a.customer_code IS DISTINCT FROM b.customer_code THEN 'customer_code' END,
           CASE WHEN a.employee_code IS DISTINCT FROM b.employee_code THEN 'employee_code' END,
           CASE WHEN a.order_date IS DISTINCT FROM b.order_date THEN 'order_date' END,
           CASE WHEN a.shipped_date IS DISTINCT FROM b.shipped_date THEN 'shipped_date' END,
           CASE WHEN a.status_id IS DISTINCT FROM b.status_id THEN 'status_id' END) AS differing,
       (a.shipped_date IS NULL)::INT - (b.shipped_date IS NULL)::INT AS delivered_change,
       extracted_at
FROM dim_order a JOIN order_versions b USING (order_id)
WHERE is_latest AND differing <> ''
