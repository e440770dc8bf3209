-- uses: order_view
SELECT employee, sum(delivered_flag)::BIGINT AS delivered,
       row_number() OVER (ORDER BY delivered DESC, employee)::INT AS position
FROM order_view WHERE employee IS NOT NULL GROUP BY employee
QUALIFY position <= 10
