-- uses: sheet_dates, text_ids
SELECT 'db' AS source, NULL::VARCHAR AS file_name, NULL::INT AS row_no, order_id,
       customer_id AS customer_code, 'EMP_' || employee_id AS employee_code,
       order_date::DATE AS order_date, shipped_date::DATE AS shipped_date,
       required_date::DATE AS required_date, status_id
FROM db_orders
UNION ALL
SELECT 'xl', file_name, row_no, order_id, 'EX_' || customer.parsed, 'EMP_' || employee_id,
       placed.parsed::DATE, shipped.parsed::DATE, due.parsed::DATE, try_cast(status.parsed AS INT)
FROM xl_orders
LEFT JOIN text_ids customer ON customer.cell_text = customer_id
LEFT JOIN text_ids status ON status.cell_text = status_id
LEFT JOIN sheet_dates placed ON placed.cell_text = order_date
LEFT JOIN sheet_dates shipped ON shipped.cell_text = shipped_date
LEFT JOIN sheet_dates due ON due.cell_text = required_date
