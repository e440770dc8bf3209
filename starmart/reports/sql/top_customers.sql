-- uses: order_view
SELECT company, sum(delivered_flag)::BIGINT AS delivered,
       row_number() OVER (ORDER BY delivered DESC, company)::INT AS position
FROM order_view WHERE company IS NOT NULL GROUP BY company
QUALIFY position <= 10
