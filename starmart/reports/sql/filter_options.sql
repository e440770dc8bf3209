-- uses: order_view
SELECT field, value,
       row_number() OVER (
           PARTITION BY field ORDER BY CASE WHEN field = 'year' THEN length(value) END, value
       ) AS position
FROM (
    SELECT DISTINCT field, value
    FROM (
        SELECT year::VARCHAR AS year, employee, region_name, territory_name, country_region
        FROM order_view
    ) UNPIVOT (value FOR field IN (COLUMNS(*)))
)
