-- uses: order_view
SELECT country_region, count(*) AS total_orders, sum(delivered_flag)::BIGINT AS delivered,
       sum(not_delivered_flag)::BIGINT AS not_delivered,
       round_even(10000 * delivered / total_orders, 0) / 100 AS delivery_rate,
       row_number() OVER (ORDER BY delivered DESC, country_region)::INT AS position
FROM order_view WHERE country_region IS NOT NULL GROUP BY country_region
