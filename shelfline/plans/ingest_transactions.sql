WITH texts AS (
    SELECT file_name, transaction_id,
        nullif(fields[list_position(names, 'account_id')], '') AS account_id,
        nullif(fields[list_position(names, 'product_id')], '') AS product_id,
        nullif(fields[list_position(names, 'store_id')], '') AS store_id,
        nullif(fields[list_position(names, 'quantity')], '') AS units,
        nullif(fields[list_position(names, 'amount_cents')], '') AS amount,
        nullif(fields[list_position(names, 'discount_pct')], '') AS discount,
        nullif(fields[list_position(names, 'payment_method')], '') AS payment_method,
        nullif(fields[list_position(names, 'transaction_ts')], '') AS sold_at,
        nullif(fields[list_position(names, 'coupon_code')], '') AS coupon_code,
        nullif(fields[list_position(names, 'loyalty_points')], '') AS points,
        nullif(fields[list_position(names, 'note')], '') AS note
    FROM csv_records SEMI JOIN latest_uploads USING (upload_id)
)
SELECT transaction_id, account_id, product_id, store_id,
    strict_int(units) AS quantity, strict_int(amount) AS amount_cents,
    strict_double(discount) AS discount_pct, payment_method, strict_timestamp(sold_at) AS transaction_ts,
    coupon_code, strict_int(points) AS loyalty_points, note,
    nullif('{' || concat_ws(',',
        if(amount_cents IS NULL, '"amount_cents":' || to_json(amount), NULL),
        if(discount_pct IS NULL, '"discount_pct":' || to_json(discount), NULL),
        if(loyalty_points IS NULL, '"loyalty_points":' || to_json(points), NULL),
        if(quantity IS NULL, '"quantity":' || to_json(units), NULL),
        if(transaction_ts IS NULL, '"transaction_ts":' || to_json(sold_at), NULL)) || '}', '{}') AS _rescued_data,
    TIMESTAMPTZ '2024-02-01 12:00:00' AS ingestion_timestamp, file_name AS source_file
FROM texts
