SELECT month_of(transaction_ts) AS sale_month, strip_upper(category) AS category,
    price_tier(unit_price) AS price_tier, count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(amount_cents), 0)::BIGINT AS revenue_cents
FROM sales LEFT JOIN products USING (product_id) GROUP BY ALL
