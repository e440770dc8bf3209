-- uses: star_join
SELECT * REPLACE (nullif(country_region, 'nan') AS country_region,
                  coalesce(emp_first, '') AS emp_first, coalesce(emp_last, '') AS emp_last),
       nullif(regexp_replace(concat(emp_first, ' ', emp_last),
                             '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS employee,
       orders_delivered AS delivered_flag, orders_not_delivered AS not_delivered_flag
FROM star_join
