-- uses: monthly_delivery_split
SELECT month_start, delivered FROM monthly_delivery_split
