-- uses: text_ids
SELECT 'EX_' || parsed AS customer_code, nullif(company, '') AS company, last_name, first_name,
       city, state_province,
       coalesce(nullif(country_region, ''), nullif(country, '')) AS country_region,
       file_name, row_no
FROM xl_customers JOIN text_ids ON cell_text = id
WHERE parsed IS NOT NULL
