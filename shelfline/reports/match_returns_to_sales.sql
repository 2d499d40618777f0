SELECT back.transaction_id AS return_id, back.account_id, back.product_id, back.transaction_ts AS returned_at,
    bought.transaction_id AS purchase_id,
    ((epoch_us(back.transaction_ts) - epoch_us(bought.transaction_ts)) // 86400000000)::INT AS days_kept,
    back.store_id <> bought.store_id AS other_store,
    -back.amount_cents::HUGEINT * bought.quantity > -back.quantity::HUGEINT * bought.amount_cents
        AS refunded_above_price,
    CASE WHEN back.account_id IS NULL THEN 'no_account' WHEN back.product_id IS NULL THEN 'no_product'
         WHEN back.transaction_ts IS NULL THEN 'no_time' WHEN purchase_id IS NULL THEN 'no_purchase'
    END AS unmatched_reason
FROM sales AS back
LEFT JOIN (FROM sales WHERE quantity > 0) AS bought
    ON bought.account_id = back.account_id AND bought.product_id = back.product_id
    AND bought.transaction_ts <= back.transaction_ts
WHERE back.quantity < 0
QUALIFY row_number() OVER (
    PARTITION BY back.transaction_id ORDER BY bought.transaction_ts DESC, bought.transaction_id DESC) = 1
