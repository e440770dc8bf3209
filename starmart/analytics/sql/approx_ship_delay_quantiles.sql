-- uses: dim_order, dim_customer
SELECT country_region, count(*) AS n_orders,
       quantile_disc(shipped_date - order_date, 0.5)::INT AS p50_days,
       quantile_disc(shipped_date - order_date, 0.9)::INT AS p90_days,
       quantile_disc(shipped_date - order_date, 0.99)::INT AS p99_days
FROM dim_order JOIN dim_customer USING (customer_code)
WHERE shipped_date >= order_date AND country_region <> 'nan'
GROUP BY country_region
