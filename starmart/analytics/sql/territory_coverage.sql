-- uses: dim_territory, employee_territory_bridge, fact_orders
SELECT territory_code, territory_name, count(DISTINCT employee_key) AS n_employees,
       count(order_id) AS covered_orders,
       count(*) FILTER (orders_delivered = 1) AS covered_delivered,
       count(*) FILTER (fact_orders.territory_key = dim_territory.territory_key) AS credited_orders
FROM dim_territory
LEFT JOIN employee_territory_bridge USING (territory_key)
LEFT JOIN fact_orders USING (employee_key)
GROUP BY territory_code, territory_name
