-- uses: dim_order
SELECT period, count(*) AS n_orders, count(DISTINCT customer_code) AS active_customers
FROM (
    SELECT customer_code,
           unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
    FROM dim_order WHERE order_date IS NOT NULL AND customer_code IS NOT NULL
)
GROUP BY period
