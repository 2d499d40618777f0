SELECT transaction_id, account_id, product_id, amount_cents, strip_upper(category) AS category,
    price_tier(unit_price) AS price_tier, strip_title(Name) AS account_name, strip(Industry) AS industry
FROM lines LEFT JOIN products USING (product_id) LEFT JOIN accounts ON Id = account_id
