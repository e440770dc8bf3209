SELECT unnest(['dim_date', 'dim_region', 'dim_territory', 'dim_customer', 'dim_employee',
               'dim_order', 'employee_territory_bridge', 'fact_orders']) AS table_name
