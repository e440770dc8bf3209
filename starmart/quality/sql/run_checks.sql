-- uses: union_orders, dim_date, dim_customer, dim_employee, dim_order, fact_orders_staged
SELECT calendar, check_name, observed, observed = 0 OR check_name LIKE 'unmapped%' AS passed
FROM (
    SELECT 'default' AS calendar, 'date_coverage' AS check_name, count(*) AS observed
    FROM union_orders WHERE order_date NOT IN (SELECT date_value FROM dim_date)
    UNION ALL
    SELECT 'narrowed', 'date_coverage', count(*)
    FROM union_orders WHERE year(order_date) NOT BETWEEN 2021 AND 2023
    UNION ALL
    SELECT unnest(['default', 'narrowed']), check_name, observed
    FROM (
        SELECT (SELECT count(*) FROM (SELECT 1 FROM dim_customer GROUP BY customer_code
                                      HAVING count(*) > 1)) AS unique_customer_code,
               (SELECT count(*) FROM (SELECT 1 FROM dim_employee GROUP BY employee_code
                                      HAVING count(*) > 1)) AS unique_employee_code,
               (SELECT count(*) FROM (SELECT 1 FROM dim_order GROUP BY dim_order.order_id
                                      HAVING count(*) > 1)) AS unique_order_id,
               (SELECT count(*) FROM dim_order) - count(DISTINCT order_id) AS fact_completeness,
               count(*) FILTER (orders_delivered + orders_not_delivered <> 1) AS flag_sum,
               count(*) - count(customer_key) AS unmapped_customer,
               count(*) - count(employee_key) AS unmapped_employee,
               count(*) - count(source_region_id) AS unmapped_region,
               count(*) - count(source_territory_id) AS unmapped_territory
        FROM fact_orders_staged
    ) UNPIVOT (observed FOR check_name IN (COLUMNS(*)))
)
