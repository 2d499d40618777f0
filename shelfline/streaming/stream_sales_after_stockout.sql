SELECT DISTINCT store_id, product_id, last_stock_update AS stockout_at, transaction_id, transaction_ts,
    ((epoch_us(transaction_ts) - epoch_us(stockout_at)) // 60000000)::INT AS minutes_after
FROM readings JOIN lines USING (store_id, product_id)
WHERE q = 0 AND transaction_id IS NOT NULL AND quantity > 0
    AND transaction_ts >= stockout_at AND transaction_ts < stockout_at + INTERVAL 24 HOURS
