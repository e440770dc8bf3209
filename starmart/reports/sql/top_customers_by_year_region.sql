-- uses: order_view
SELECT year, region_name, company, sum(delivered_flag)::BIGINT AS delivered,
       row_number() OVER (PARTITION BY year, region_name ORDER BY delivered DESC, company)::INT
           AS position
FROM order_view
WHERE year IS NOT NULL AND region_name IS NOT NULL AND company IS NOT NULL
GROUP BY year, region_name, company
QUALIFY position <= 10
