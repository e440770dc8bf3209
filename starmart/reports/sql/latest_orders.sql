-- uses: order_details
SELECT * REPLACE (position::INT AS position) FROM order_details WHERE position <= 200
