-- uses: dim_order, order_versions, stale_orders
SELECT *, (shipped_date IS NOT NULL)::INT AS orders_delivered,
       CASE WHEN order_id NOT IN (SELECT order_id FROM dim_order) THEN 'inserted'
            WHEN order_id IN (SELECT order_id FROM stale_orders) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (
    FROM dim_order ANTI JOIN order_versions USING (order_id)
    UNION ALL
    SELECT * EXCLUDE (extracted_at, is_earliest, is_latest) FROM order_versions WHERE is_latest
)
