-- uses: dim_date, dim_order
WITH spans AS (
    SELECT order_date AS opens,
           CASE WHEN shipped_date IS NOT NULL THEN greatest(order_date, shipped_date) END AS closes
    FROM dim_order WHERE order_date IS NOT NULL
)
SELECT date_value,
       (SELECT count(*) FROM spans WHERE opens = date_value) AS placed,
       (SELECT count(*) FROM spans WHERE closes = date_value) AS closed,
       (SELECT count(*) FROM spans
        WHERE opens <= date_value AND coalesce(closes, DATE 'infinity') > date_value) AS open_orders
FROM dim_date
