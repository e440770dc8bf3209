-- uses: dim_region
SELECT row_number() OVER (ORDER BY territory_id) AS territory_key, territory_id AS territory_code,
       regexp_replace(territory_description, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
           AS territory_name,
       region_key
FROM db_territories LEFT JOIN dim_region ON region_code = 'REG_' || region_id
