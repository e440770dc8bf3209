-- uses: dim_order
SELECT count(shipped_date) FILTER (isodow(order_date) > 5) AS weekend_count,
       count(shipped_date) FILTER (isodow(order_date) <= 5) AS weekday_count
FROM dim_order
