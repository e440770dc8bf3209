-- uses: order_versions
SELECT date_trunc('month', order_date)::DATE AS month_start, count(shipped_date) AS delivered,
       count(*) - count(shipped_date) AS not_delivered
FROM order_versions WHERE is_latest AND order_date IS NOT NULL GROUP BY month_start
