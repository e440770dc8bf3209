-- uses: dim_customer
SELECT country_region, count(*) AS total_orders, count(shipped_date) AS delivered,
       total_orders - delivered AS not_delivered,
       round_even(10000 * delivered / total_orders, 0) / 100 AS delivery_rate
FROM db_orders JOIN dim_customer ON customer_code = customer_id
WHERE country_region <> 'nan'
GROUP BY country_region
