-- uses: order_view
SELECT order_id, date_value, company, employee, delivered_flag, not_delivered_flag, region_name,
       territory_name, country_region,
       row_number() OVER (ORDER BY date_value DESC NULLS LAST, order_id) AS position
FROM order_view
