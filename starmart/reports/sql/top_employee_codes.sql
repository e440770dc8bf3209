-- uses: dim_order
SELECT employee_code, count(shipped_date) AS delivered, count(*) AS n_orders,
       row_number() OVER (ORDER BY delivered DESC, employee_code)::INT AS position
FROM dim_order WHERE employee_code IS NOT NULL GROUP BY employee_code
QUALIFY position <= 10
