-- uses: db_customer_versions, sheet_customers, dim_customer, first_load_accepted
WITH kept AS (FROM dim_customer WHERE (FROM first_load_accepted))
SELECT (SELECT count(*) FROM kept)
           + row_number() OVER (ORDER BY source, file_name, row_no, customer_code) AS customer_key,
       *
FROM (
    FROM (
        SELECT 'db' AS source, * FROM db_customer_versions
        UNION ALL BY NAME SELECT 'xl' AS source, * FROM sheet_customers
    )
    ANTI JOIN kept USING (customer_code)
    QUALIFY row_number() OVER (
        PARTITION BY customer_code ORDER BY source, extracted_at DESC NULLS LAST, file_name, row_no
    ) = 1
)
