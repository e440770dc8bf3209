-- uses: db_customer_versions, sheet_customers
SELECT row_number() OVER (ORDER BY source, file_name, row_no, customer_code) AS customer_key,
       customer_code, company, last_name, first_name, city, state_province, country_region
FROM (
    FROM (
        SELECT 'db' AS source, * FROM db_customer_versions WHERE extracted_at IS NULL
        UNION ALL BY NAME SELECT 'xl' AS source, * FROM sheet_customers
    )
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY source, file_name, row_no) = 1
)
