SELECT *, 100 * (new_price - old_price) / old_price::DOUBLE AS change_pct,
    price_tier(old_price) AS old_tier, price_tier(new_price) AS new_tier
FROM (
    SELECT product_id, __START_AT AS changed_at,
        lag(max(unit_price)) OVER (PARTITION BY product_id ORDER BY __START_AT) AS old_price,
        max(unit_price) AS new_price
    FROM product_versions WHERE unit_price > 0 AND ends_at > __START_AT GROUP BY product_id, __START_AT)
WHERE old_price <> new_price
