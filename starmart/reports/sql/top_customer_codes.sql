-- uses: dim_order
SELECT customer_code, count(shipped_date) AS delivered, count(*) AS n_orders,
       row_number() OVER (ORDER BY delivered DESC, customer_code)::INT AS position
FROM dim_order WHERE customer_code IS NOT NULL GROUP BY customer_code
QUALIFY position <= 10
