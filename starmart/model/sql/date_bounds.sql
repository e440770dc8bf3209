-- uses: union_orders
SELECT min(d) AS first_day, max(d) AS last_day
FROM (SELECT unnest([order_date, shipped_date, required_date]) AS d FROM union_orders)
