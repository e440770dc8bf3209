-- uses: dim_order
SELECT n::INT AS weekday_num, dayname(DATE '2024-01-01' + n::INT) AS weekday_name,
       count(*) FILTER (m = 1) AS jan, count(*) FILTER (m = 2) AS feb,
       count(*) FILTER (m = 3) AS mar, count(*) FILTER (m = 4) AS apr,
       count(*) FILTER (m = 5) AS may, count(*) FILTER (m = 6) AS jun,
       count(*) FILTER (m = 7) AS jul, count(*) FILTER (m = 8) AS aug,
       count(*) FILTER (m = 9) AS sep, count(*) FILTER (m = 10) AS oct,
       count(*) FILTER (m = 11) AS nov, count(*) FILTER (m = 12) AS "dec"
FROM range(7) weekdays(n)
LEFT JOIN (
    SELECT isodow(order_date) - 1 AS n, month(order_date) AS m
    FROM dim_order WHERE shipped_date IS NOT NULL
) USING (n)
GROUP BY n
