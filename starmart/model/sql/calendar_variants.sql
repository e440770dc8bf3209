-- uses: date_bounds
SELECT variant, strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date_value,
       year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       monthname(d) AS month_name, day(d)::INT AS day, isodow(d)::INT AS day_of_week,
       (isodow(d) > 5)::INT AS is_weekend
FROM (
    SELECT variant, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d
    FROM (
        SELECT 'data' AS variant, first_day, last_day FROM date_bounds
        UNION ALL SELECT 'start', DATE '2022-01-01', last_day FROM date_bounds
        UNION ALL SELECT 'end', first_day, DATE '2026-12-31' FROM date_bounds
        UNION ALL SELECT 'both', DATE '2021-01-01', DATE '2023-12-31'
    )
)
