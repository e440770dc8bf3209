-- uses: fact_orders, dim_order, stream_order_load, order_versions
-- uses: first_load_accepted, second_load_rows
WITH arrived AS (
    SELECT facts.* EXCLUDE (extracted_at), customer_code, shipped_date
    FROM stream_order_load facts JOIN order_versions USING (order_id) WHERE is_earliest
)
FROM (
    SELECT fact_orders.*, customer_code, shipped_date, false AS streamed
    FROM fact_orders JOIN dim_order USING (order_id)
    UNION ALL
    SELECT CASE WHEN NOT EXISTS (FROM second_load_rows WHERE broken AND table_name != 'dim_order')
                 AND NOT EXISTS (FROM arrived WHERE length(customer_code) > 50)
                THEN (SELECT count(*) FROM fact_orders) + row_number() OVER (ORDER BY order_id) END,
           *, true
    FROM arrived
)
WHERE (FROM first_load_accepted)
