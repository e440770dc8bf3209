-- uses: order_view
SELECT column_name, count(*) FILTER (is_null) AS missing,
       round_even(10000 * missing / count(*), 0) / 100 AS missing_pct,
       row_number() OVER (ORDER BY missing DESC, column_name)::INT AS position
FROM (SELECT COLUMNS(*) IS NULL FROM order_view) UNPIVOT (is_null FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
