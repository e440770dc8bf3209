-- uses: union_orders, order_versions
-- All order rows once the latest extracts have replaced the database's.
FROM union_orders WHERE source = 'xl' OR order_id NOT IN (SELECT order_id FROM db_order_updates)
UNION ALL BY NAME
SELECT DISTINCT 'db' AS source, versions.*, required_date::DATE AS required_date
FROM order_versions versions JOIN db_order_updates USING (order_id, extracted_at)
WHERE is_latest
