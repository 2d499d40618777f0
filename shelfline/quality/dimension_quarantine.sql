SELECT 'accounts' AS dataset, Id AS record_id, Name AS record_name, __START_AT AS version_start,
    concat_ws(',',
        if(clean_id(Id) IS NULL, 'valid_account_id', NULL),
        if(clean_id(Name) IS NULL, 'valid_account_name', NULL),
        if(NOT IsDeleted, NULL, 'not_deleted')) AS broken_rules,
    clean_id(Id) IS NULL AS blocks_update
FROM bronze_account WHERE __END_AT IS NULL AND broken_rules <> ''
UNION ALL
SELECT 'products', product_id, product_name, __START_AT,
    concat_ws(',',
        if(product_id IS NULL, 'valid_product_id', NULL),
        if(product_name IS NULL, 'valid_product_name', NULL),
        if(unit_price > 0, NULL, 'valid_unit_price')) AS broken_rules,
    product_id IS NULL
FROM bronze_product_catalog WHERE __END_AT IS NULL AND broken_rules <> ''
