-- uses: dim_customer, db_customer_versions, upsert_orders
WITH states AS (
    SELECT *, to_json([company, last_name, first_name, city, state_province, country_region]) AS state
    FROM (
        SELECT * EXCLUDE (customer_key), NULL::TIMESTAMP AS extracted_at FROM dim_customer
        UNION FROM db_customer_versions WHERE extracted_at IS NOT NULL
    )
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_code ORDER BY extracted_at NULLS FIRST)
),
versions AS (
    SELECT customer_code, (row_number() OVER in_time)::INT AS version, extracted_at AS valid_from,
           lead(extracted_at) OVER in_time AS valid_to,
           * EXCLUDE (customer_code, extracted_at, state)
    FROM states
    WINDOW in_time AS (PARTITION BY customer_code ORDER BY extracted_at NULLS FIRST)
)
SELECT versions.*, count(order_date) AS n_orders, count(shipped_date) AS delivered
FROM versions
LEFT JOIN upsert_orders placed
  ON placed.customer_code = versions.customer_code
 AND order_date >= CASE WHEN version = 1 THEN '-infinity'::TIMESTAMP ELSE valid_from END
 AND order_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
