WITH uses(table_name, column_name, id) AS (
    SELECT 'bronze_transactions', 'product_id', product_id FROM lines
    UNION ALL SELECT 'bronze_transactions', 'account_id', account_id FROM lines
    UNION ALL SELECT 'bronze_inventory', 'product_id', clean_id(product_id) FROM bronze_inventory
), versions(column_name, id, is_open, is_kept) AS (
    SELECT 'product_id', product_id, __END_AT IS NULL, is_kept FROM product_versions
    UNION ALL SELECT 'account_id', Id, __END_AT IS NULL, is_kept FROM account_versions
)
SELECT table_name, column_name, id AS missing_id,
    CASE bool_or(is_open) WHEN true THEN 'dropped' WHEN false THEN 'closed' ELSE 'unknown' END AS reason, row_count
FROM (SELECT *, count(*) AS row_count FROM uses WHERE id IS NOT NULL GROUP BY ALL)
LEFT JOIN versions USING (column_name, id)
GROUP BY ALL HAVING bool_or(is_open AND is_kept) IS NOT TRUE
