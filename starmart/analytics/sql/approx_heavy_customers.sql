-- uses: dim_order
SELECT customer_code, count(*) AS delivered_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_delivered
FROM dim_order
WHERE shipped_date IS NOT NULL AND customer_code IS NOT NULL
GROUP BY customer_code
QUALIFY 200 * delivered_estimate >= total_delivered
