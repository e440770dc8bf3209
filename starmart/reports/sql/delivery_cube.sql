-- uses: order_view
SELECT coalesce(nullif(concat_ws(',',
           CASE WHEN grouping(year) = 0 THEN 'year' END,
           CASE WHEN grouping(employee) = 0 THEN 'employee' END,
           CASE WHEN grouping(region_name) = 0 THEN 'region_name' END,
           CASE WHEN grouping(territory_name) = 0 THEN 'territory_name' END), ''), 'all')
           AS grouped_by,
       year, employee, region_name, territory_name, count(*) AS total_orders,
       count(*) FILTER (delivered_flag = 1) AS delivered,
       count(*) FILTER (not_delivered_flag = 1) AS not_delivered
FROM order_view
GROUP BY CUBE (year, employee, region_name, territory_name)
