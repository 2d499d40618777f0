SELECT *, concat_ws(',',
    if(clean_id(inventory_id) IS NULL, 'valid_inventory_id', NULL),
    if(clean_id(product_id) IS NULL, 'valid_product_id', NULL),
    if(clean_id(store_id) IS NULL, 'valid_store_id', NULL),
    if(stock_quantity >= 0, NULL, 'valid_stock_quantity'),
    if(reorder_level >= 0, NULL, 'valid_reorder_level')) AS broken_rules
FROM bronze_inventory WHERE broken_rules <> ''
