SELECT DISTINCT transaction_id, account_id, product_id, store_id, quantity, amount_cents, discount_pct,
    payment_method, transaction_ts
FROM lines WHERE transaction_id IS NOT NULL
