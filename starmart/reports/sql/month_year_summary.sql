-- uses: monthly_delivery_split
SELECT strftime(month_start, '%m/%Y') AS month_year, delivered,
       delivered + not_delivered AS n_orders,
       row_number() OVER (ORDER BY month_year)::INT AS position
FROM monthly_delivery_split
QUALIFY position <= 6
