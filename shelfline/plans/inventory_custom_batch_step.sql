SELECT unnest(['batch', 'stream']) AS read_mode, strip(inventory_id) AS inventory_id,
    strip(product_id) AS product_id, strip(store_id) AS store_id, reorder_level - stock_quantity AS shortfall
FROM bronze_inventory WHERE stock_quantity BETWEEN 0 AND reorder_level
