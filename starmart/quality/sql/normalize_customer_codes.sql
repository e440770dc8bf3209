-- uses: dim_order, dim_customer
WITH normalized AS (
    SELECT customer_code,
           upper(regexp_replace(regexp_replace(customer_code, '[\p{Cc}\p{Cf}]', '', 'g'),
                                '^\pZ+|\pZ+$', '', 'g')) AS normalized_code
    FROM (SELECT customer_code FROM dim_order UNION SELECT customer_code FROM dim_customer)
)
SELECT stray.customer_code, stray.normalized_code, n_orders,
       count(known.customer_code) AS n_candidates,
       CASE WHEN n_candidates = 1 THEN min(known.customer_code) END AS matched_code
FROM (SELECT customer_code, count(*) AS n_orders FROM dim_order GROUP BY customer_code)
ANTI JOIN dim_customer USING (customer_code)
JOIN normalized stray USING (customer_code)
LEFT JOIN (FROM normalized SEMI JOIN dim_customer USING (customer_code)) known
       ON known.normalized_code = nullif(stray.normalized_code, '')
GROUP BY stray.customer_code, stray.normalized_code, n_orders
