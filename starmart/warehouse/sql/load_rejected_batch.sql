-- uses: load_warehouse, first_load_accepted, dim_date, later_order_rows
-- uses: second_load_orders, second_load_rows
WITH kept_days AS (SELECT date_value FROM dim_date WHERE (FROM first_load_accepted)),
new_days AS (
    SELECT unnest(generate_series(min(least(order_date, shipped_date, required_date)),
                                  DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS date_value
    FROM later_order_rows
    EXCEPT FROM kept_days
),
offered AS (
    FROM second_load_rows
    UNION ALL SELECT 'dim_date', false FROM new_days
    UNION ALL SELECT 'fact_orders', order_date NOT IN (FROM kept_days UNION FROM new_days)
              FROM second_load_orders
)
SELECT table_name, rows_stored AS rows_before, count(offered.table_name) AS rows_offered,
       count(*) FILTER (broken) AS rows_broken,
       rows_stored + CASE WHEN bool_or(bool_or(broken)) OVER () THEN 0
                          ELSE count(offered.table_name) END AS rows_after
FROM load_warehouse LEFT JOIN offered USING (table_name)
GROUP BY table_name, rows_stored
