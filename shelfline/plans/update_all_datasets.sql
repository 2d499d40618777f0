WITH inputs(dataset, is_kept, is_fatal) AS (
    SELECT 'transactions', true, false FROM csv_records SEMI JOIN latest_uploads USING (upload_id)
    UNION ALL
    SELECT 'accounts', NOT IsDeleted AND clean_id(Name) IS NOT NULL, clean_id(Id) IS NULL
    FROM bronze_account WHERE __END_AT IS NULL
    UNION ALL
    SELECT 'inventory', clean_id(inventory_id) || clean_id(product_id) || clean_id(store_id) IS NOT NULL
        AND stock_quantity >= 0 AND reorder_level >= 0, false
    FROM bronze_inventory
    UNION ALL
    SELECT 'products', product_name IS NOT NULL AND unit_price > 0, product_id IS NULL
    FROM bronze_product_catalog WHERE __END_AT IS NULL
)
SELECT dataset, if(bool_or(is_fatal), 'failed', 'completed') AS run_status, count(is_fatal) AS source_rows,
    if(bool_or(is_fatal), 0, count(*) FILTER (is_kept)) AS stored_rows
FROM unnest(['transactions', 'accounts', 'inventory', 'products']) AS datasets(dataset)
LEFT JOIN inputs USING (dataset) GROUP BY dataset
