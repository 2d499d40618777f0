SELECT transaction_id, sales.product_id, transaction_ts, unit_price AS list_price,
    price_tier(unit_price) AS price_tier,
    (quantity * unit_price::DECIMAL(28, 2) - amount_cents * 0.01)::DECIMAL(38, 2) AS markdown
FROM sales LEFT JOIN product_versions AS version ON version.product_id = sales.product_id AND unit_price > 0
    AND __START_AT <= transaction_ts AND transaction_ts < ends_at
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY __START_AT DESC, version.tie DESC) = 1
