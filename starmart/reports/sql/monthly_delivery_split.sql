-- uses: dim_order
SELECT date_trunc('month', order_date)::DATE AS month_start, count(shipped_date) AS delivered,
       count(*) - count(shipped_date) AS not_delivered
FROM dim_order
WHERE order_date IS NOT NULL
GROUP BY month_start
