SELECT store_id, revenue_rank, product_id, revenue_cents, units, stock_status
FROM (
    SELECT store_id, product_id, coalesce(sum(amount_cents), 0)::BIGINT AS revenue_cents,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        row_number() OVER (PARTITION BY store_id ORDER BY revenue_cents DESC, product_id)::INT AS revenue_rank
    FROM sales WHERE store_id || product_id IS NOT NULL GROUP BY store_id, product_id)
LEFT JOIN positions USING (store_id, product_id) WHERE revenue_rank <= 10
