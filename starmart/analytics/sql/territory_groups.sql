-- uses: dim_territory, employee_territory_bridge, fact_orders
WITH RECURSIVE links AS (
    SELECT DISTINCT a.territory_key AS here, b.territory_key AS there
    FROM employee_territory_bridge a JOIN employee_territory_bridge b USING (employee_key)
),
reached AS (
    SELECT territory_code AS origin, territory_key FROM dim_territory
    UNION
    SELECT origin, there FROM reached JOIN links ON here = territory_key
),
grouped AS (SELECT territory_key, min(origin) AS group_code FROM reached GROUP BY territory_key),
totals AS (
    SELECT group_code, count(DISTINCT employee_key) AS employees,
           count(*) FILTER (orders_delivered = 1) AS delivered
    FROM (SELECT DISTINCT group_code, employee_key
          FROM grouped LEFT JOIN employee_territory_bridge USING (territory_key))
    LEFT JOIN fact_orders USING (employee_key)
    GROUP BY group_code
)
SELECT territory_code, group_code, count(*) OVER (PARTITION BY group_code) AS group_territories,
       employees AS group_employees, delivered AS group_delivered
FROM dim_territory JOIN grouped USING (territory_key) JOIN totals USING (group_code)
