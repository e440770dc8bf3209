SELECT row_number() OVER (ORDER BY source, file_name, row_no, id) AS employee_key,
       'EMP_' || id AS employee_code, last_name, first_name, job_title, city, country_region
FROM (
    FROM (
        SELECT 'xl' AS source, file_name, row_no, id, last_name, first_name, city,
               coalesce(nullif(title, ''), nullif(job_title, '')) AS job_title,
               coalesce(nullif(country_region, ''), nullif(country, '')) AS country_region
        FROM xl_employees
        UNION ALL
        SELECT 'db', NULL, NULL, employee_id, last_name, first_name, city, nullif(title, ''),
               country
        FROM db_employees
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source, file_name, row_no) = 1
)
