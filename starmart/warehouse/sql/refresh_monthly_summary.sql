-- uses: dim_order, upsert_orders
SELECT date_trunc('month', order_date)::DATE AS month_start,
       count(shipped_date) FILTER (is_old) AS delivered_before,
       count(*) FILTER (is_old AND shipped_date IS NULL) AS not_delivered_before,
       count(shipped_date) FILTER (NOT is_old) AS delivered,
       count(*) FILTER (NOT is_old AND shipped_date IS NULL) AS not_delivered,
       delivered <> delivered_before OR not_delivered <> not_delivered_before AS changed
FROM (
    SELECT true AS is_old, order_date, shipped_date FROM dim_order
    UNION ALL SELECT false, order_date, shipped_date FROM upsert_orders
)
WHERE order_date IS NOT NULL
GROUP BY month_start
