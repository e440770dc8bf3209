-- uses: dim_customer, db_customer_versions
SELECT *, NULL::TIMESTAMP AS first_extracted_at FROM dim_customer
UNION ALL
SELECT (SELECT count(*) FROM dim_customer)
           + row_number() OVER (ORDER BY extracted_at, customer_code), *
FROM (
    FROM db_customer_versions ANTI JOIN dim_customer USING (customer_code)
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY extracted_at) = 1
)
