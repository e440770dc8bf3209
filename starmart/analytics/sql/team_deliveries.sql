-- uses: dim_order
WITH RECURSIVE teams AS (
    SELECT employee_id AS head, employee_id AS member FROM db_employees
    UNION
    SELECT head, employee_id FROM teams JOIN db_employees ON reports_to = member
)
SELECT 'EMP_' || head AS employee_code, count(DISTINCT member) AS team_size,
       count(shipped_date) FILTER (member = head) AS own_delivered,
       count(order_id) AS team_orders, count(shipped_date) AS team_delivered
FROM teams LEFT JOIN dim_order ON dim_order.employee_code = 'EMP_' || member
GROUP BY head
