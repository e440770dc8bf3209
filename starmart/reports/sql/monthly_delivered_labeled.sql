-- uses: monthly_delivery_split
SELECT strftime(month_start, '%b %Y') AS month_label, month(month_start)::INT AS month_order,
       delivered, row_number() OVER (ORDER BY month(month_start), month_start)::INT AS position
FROM monthly_delivery_split
