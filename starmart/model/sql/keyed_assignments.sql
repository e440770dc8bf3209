-- uses: dim_employee, dim_territory, text_ids
-- The readable assignments of known employees, with the key of the territory if there is one.
SELECT employee_key, assigned.parsed AS territory_number,
       (SELECT min(territory_key)
        FROM dim_territory JOIN text_ids own ON own.cell_text = territory_code
        WHERE own.parsed = assigned.parsed) AS territory_key
FROM db_employee_territories
JOIN dim_employee ON employee_code = 'EMP_' || employee_id
JOIN text_ids assigned ON assigned.cell_text = territory_id
WHERE assigned.parsed IS NOT NULL
