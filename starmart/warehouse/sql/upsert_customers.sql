-- uses: dim_customer, db_customer_versions
WITH latest AS (
    SELECT * EXCLUDE (extracted_at) FROM db_customer_versions
    WHERE extracted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY extracted_at DESC) = 1
),
changed AS (
    SELECT customer_key, latest.* FROM latest JOIN dim_customer USING (customer_code)
    EXCEPT FROM dim_customer
)
SELECT *, 'unchanged' AS outcome FROM dim_customer ANTI JOIN changed USING (customer_code)
UNION ALL SELECT *, 'updated' FROM changed
UNION ALL
SELECT (SELECT count(*) FROM dim_customer) + row_number() OVER (ORDER BY customer_code), *,
       'inserted'
FROM latest ANTI JOIN dim_customer USING (customer_code)
