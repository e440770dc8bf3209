-- uses: dim_customer
WITH legacy AS (
    SELECT *, 'SQL_' || (row_number() OVER (ORDER BY row_no) - 1) AS customer_code,
           regexp_extract_all(contact_name, '[^\pZ\t-\r\x85]+') AS words
    FROM db_legacy_customers
)
SELECT *, NULL::DECIMAL(19, 4) AS credit_limit FROM dim_customer
UNION ALL
SELECT (SELECT count(*) FROM dim_customer) + row_number() OVER (ORDER BY row_no), customer_code,
       coalesce(nullif(company_name, ''), nullif(company, '')),
       CASE WHEN len(words) > 1 THEN array_to_string(words[2:], ' ') ELSE words[1] END,
       CASE WHEN len(words) > 1 THEN words[1] END,
       city, coalesce(nullif(region, ''), nullif(state_province, '')), country, credit_limit
FROM legacy ANTI JOIN dim_customer USING (customer_code)
