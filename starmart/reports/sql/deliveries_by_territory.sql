-- uses: order_view
SELECT territory_name, sum(delivered_flag)::BIGINT AS delivered,
       row_number() OVER (ORDER BY delivered DESC, territory_name)::INT AS position
FROM order_view WHERE territory_name IS NOT NULL GROUP BY territory_name
