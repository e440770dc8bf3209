-- uses: winning_orders
SELECT date_trunc('month', order_date)::DATE AS month_start,
       count(*) FILTER (outcome = 'on_time') AS on_time, count(*) FILTER (outcome = 'late') AS late,
       count(*) FILTER (outcome = 'no_deadline') AS no_deadline,
       count(*) FILTER (outcome = 'not_shipped') AS not_shipped,
       avg(shipped_date - order_date) FILTER (shipped_date >= order_date) AS avg_days_to_ship
FROM (
    SELECT *, CASE WHEN shipped_date IS NULL THEN 'not_shipped'
                   WHEN required_date IS NULL THEN 'no_deadline'
                   WHEN shipped_date <= required_date THEN 'on_time' ELSE 'late' END AS outcome
    FROM winning_orders WHERE order_date IS NOT NULL
)
GROUP BY month_start
