SELECT unnest(['db_orders', 'db_customers', 'db_employees', 'db_regions', 'db_territories',
               'db_employee_territories', 'xl_orders', 'xl_customers', 'xl_employees'])
           AS table_name
