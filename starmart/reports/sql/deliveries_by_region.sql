-- uses: order_view
SELECT region_name, sum(delivered_flag)::BIGINT AS delivered,
       row_number() OVER (ORDER BY delivered DESC, region_name)::INT AS position
FROM order_view WHERE region_name IS NOT NULL GROUP BY region_name
