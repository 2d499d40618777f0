SELECT inventory_id, product_id, store_id, stock_quantity, reorder_level,
    strip(warehouse_location) AS warehouse_location, last_stock_update, q <= r AS needs_reorder, stock_status,
    CASE WHEN r > 0 THEN round_even(q / r * 100 * 100, 0) / 100
         WHEN q > 0 THEN 'infinity'::DOUBLE END AS stock_health_pct,
    TIMESTAMPTZ '2024-02-01 12:00:00' AS silver_processed_at
FROM readings
