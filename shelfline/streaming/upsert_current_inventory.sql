SELECT inventory_id, product_id, store_id, stock_quantity, reorder_level,
    strip(warehouse_location) AS warehouse_location, last_stock_update, q <= r AS needs_reorder, stock_status
FROM readings
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_stock_update DESC NULLS LAST, tie DESC) = 1
