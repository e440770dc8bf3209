SELECT row_number() OVER (ORDER BY region_id) AS region_key, 'REG_' || region_id AS region_code,
       min(regexp_replace(region_description, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
           AS region_name
FROM db_regions
GROUP BY region_id
