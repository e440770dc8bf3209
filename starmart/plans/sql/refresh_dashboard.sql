-- uses: order_view
WITH selected AS (
    SELECT 'all' AS selection, * FROM order_view
    UNION ALL
    SELECT 'focus', * FROM order_view
    WHERE year = 2023 AND region_name IN ('Calvessa', 'Dorrowmere')
),
labeled AS (
    FROM (
        SELECT selection, delivered_flag, 'total' AS delivery_kpis, year::VARCHAR AS yearly_stats,
               strftime(date_value, '%Y-%m') AS monthly_delivery_split,
               ['weekday', 'weekend'][is_weekend + 1] AS weekend_split,
               strftime(date_value, '%A %b') AS weekday_month_heatmap,
               region_name AS deliveries_by_region, territory_name AS deliveries_by_territory,
               country_region AS country_stats, company AS top_customers, employee AS top_employees
        FROM selected
        UNION ALL BY NAME
        -- The labels that appear even without orders, from the days of any one year.
        SELECT unnest(['all', 'focus']) AS selection, 0 AS delivered_flag, 'total' AS delivery_kpis,
               CASE WHEN isodow(d) > 5 THEN 'weekend' ELSE 'weekday' END AS weekend_split,
               strftime(d, '%A %b') AS weekday_month_heatmap
        FROM generate_series(DATE '2001-01-01', DATE '2001-12-31', INTERVAL 1 DAY) any_year(d)
    ) UNPIVOT (label FOR report IN (COLUMNS(* EXCLUDE (selection, delivered_flag))))
)
SELECT selection, report, label, sum(delivered_flag)::BIGINT AS delivered
FROM labeled
GROUP BY selection, report, label
QUALIFY report NOT LIKE 'top%'
     OR row_number() OVER (PARTITION BY selection, report ORDER BY delivered DESC, label) <= 10
