-- uses: dim_employee, dim_territory, keyed_assignments
SELECT employee_code, employee_key, territory_key, region_key
FROM dim_employee
LEFT JOIN (
    FROM keyed_assignments
    QUALIFY row_number() OVER (PARTITION BY employee_key ORDER BY territory_number) = 1
) USING (employee_key)
LEFT JOIN dim_territory USING (territory_key)
