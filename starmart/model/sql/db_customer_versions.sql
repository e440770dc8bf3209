-- Database customers in the dimension's shape. Rows of the base table have no extracted_at.
SELECT customer_id AS customer_code, nullif(company_name, '') AS company,
       CASE WHEN len(words) > 1 THEN array_to_string(words[2:], ' ') ELSE words[1] END AS last_name,
       CASE WHEN len(words) > 1 THEN words[1] END AS first_name,
       city, nullif(state_province, '') AS state_province, country AS country_region, extracted_at
FROM (
    SELECT *, regexp_extract_all(contact_name, '[^\pZ\t-\r\x85]+') AS words
    FROM (FROM db_customers UNION ALL BY NAME FROM db_customer_updates)
)
