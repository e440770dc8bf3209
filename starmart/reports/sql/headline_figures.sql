-- uses: order_view
-- The headline figures of each saved selection and of each year. A share is taken in thousandths
-- first, where a tie is an exact half.
SELECT selection, year, total_orders, delivered, total_orders - delivered AS not_delivered,
       round_even(1000 * delivered / greatest(total_orders, 1), 0) / 10 AS pct_delivered,
       round(100 - pct_delivered, 1) AS pct_not_delivered
FROM (
    SELECT selection, NULL::INT AS year, count(*) FILTER (passes) AS total_orders,
           count(*) FILTER (passes AND delivered_flag = 1) AS delivered
    FROM (
        SELECT delivered_flag, true AS "none", year = 2023 AS "year",
               employee IN ('Ilvane Torvessik', 'Brusko Maldrevi', 'Oshenna Quillbrand',
                            'Perrow Zandelith') AS employees,
               region_name IN ('Calvessa', 'Dorrowmere') AS regions,
               territory_name IN ('Velmorrin', 'Tashkerry', 'Ondrevale') AS territories,
               order_view.year = 2023 AND employees AND regions AND territories AS combined,
               order_view.year = 1990 AS year_1990
        FROM order_view
    ) UNPIVOT INCLUDE NULLS (passes FOR selection IN (COLUMNS(* EXCLUDE delivered_flag)))
    GROUP BY selection
    UNION ALL
    SELECT NULL, year, count(*), count(*) FILTER (delivered_flag = 1)
    FROM order_view WHERE year IS NOT NULL GROUP BY year
)
