SELECT store_id, date_trunc('hour', transaction_ts) AS hour_start, count(*) AS sale_count,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount_cents), 0)::BIGINT AS revenue_cents
FROM sales WHERE transaction_ts IS NOT NULL GROUP BY ALL
