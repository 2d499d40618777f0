WITH texts AS (
    SELECT transaction_id,
        fields[list_position(names, 'account_id')] AS account,
        fields[list_position(names, 'product_id')] AS product,
        fields[list_position(names, 'store_id')] AS store,
        fields[list_position(names, 'quantity')] AS units,
        fields[list_position(names, 'amount_cents')] AS amount,
        fields[list_position(names, 'discount_pct')] AS discount,
        nullif(fields[list_position(names, 'payment_method')], '') AS payment_method,
        fields[list_position(names, 'transaction_ts')] AS sold_at
    FROM csv_records SEMI JOIN latest_uploads USING (upload_id)
), landed AS (
    SELECT *, row_number() OVER () AS tie
    FROM (
        SELECT clean_id(transaction_id) AS transaction_id, clean_id(account) AS account_id,
            clean_id(product) AS product_id, clean_id(store) AS store_id, strict_int(units) AS quantity,
            strict_int(amount) AS amount_cents, strict_double(discount) AS discount_pct, payment_method,
            strict_timestamp(sold_at) AS transaction_ts
        FROM texts ORDER BY ALL NULLS FIRST)
    WHERE transaction_id IS NOT NULL
), all_sales AS (
    SELECT * FROM landed QUALIFY tie = max(tie) OVER (PARTITION BY transaction_id)
    UNION ALL BY NAME
    SELECT * FROM sales ANTI JOIN landed USING (transaction_id)
)
SELECT month_of(transaction_ts) AS sale_month, store_id, strip_upper(products.category) AS category,
    strip(accounts.Industry) AS industry, count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(amount_cents), 0)::BIGINT AS revenue_cents
FROM all_sales
LEFT JOIN products USING (product_id)
LEFT JOIN accounts ON accounts.Id = account_id
GROUP BY ALL
