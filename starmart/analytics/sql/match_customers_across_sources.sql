-- uses: dim_customer
WITH plain AS (
    SELECT customer_code, customer_code IN (SELECT customer_id FROM db_customers) AS in_db,
           nullif(regexp_replace(
               replace(lower(nfc_normalize(company)), 'ς', 'σ'), '[^\pL\p{Nd}]', '', 'g'), '') firm,
           nullif(regexp_replace(
               replace(lower(nfc_normalize(city)), 'ς', 'σ'), '[^\pL\p{Nd}]', '', 'g'), '') place
    FROM dim_customer
)
SELECT sheet.customer_code, count(db.customer_code) AS n_matches,
       min(db.customer_code) AS matched_code
FROM plain sheet LEFT JOIN (FROM plain WHERE in_db) db USING (firm, place)
WHERE NOT sheet.in_db
GROUP BY sheet.customer_code
