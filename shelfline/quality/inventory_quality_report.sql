SELECT rule_name, if(rule_name = 'recent_update', 'warn', 'drop') AS rule_action, passed_rows,
    checked - passed_rows AS failed_rows, checked - (SELECT count(*) FROM readings) AS dropped_rows
FROM (
    SELECT unnest(['valid_inventory_id', 'valid_product_id', 'valid_store_id', 'valid_stock_quantity',
                   'valid_reorder_level', 'recent_update']) AS rule_name,
        unnest([count(clean_id(inventory_id)), count(clean_id(product_id)), count(clean_id(store_id)),
                count(*) FILTER (stock_quantity >= 0), count(*) FILTER (reorder_level >= 0),
                count(*) FILTER (last_stock_update >= '2023-02-01')]) AS passed_rows,
        count(*) AS checked
    FROM bronze_inventory)
