SELECT *, sum(revenue_cents) OVER (
    PARTITION BY store_id ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS revenue_7d_cents
FROM (
    SELECT store_id, transaction_ts::DATE AS sale_date, count(*) AS sale_count,
        count(DISTINCT account_id) AS buyers, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(amount_cents), 0)::BIGINT AS revenue_cents,
        coalesce(-sum(amount_cents) FILTER (amount_cents < 0), 0)::BIGINT AS refund_cents
    FROM sales WHERE transaction_ts IS NOT NULL GROUP BY ALL)
