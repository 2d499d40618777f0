WITH first_loads AS (
    SELECT transaction_id, min(ingestion_timestamp) AS first_load FROM lines GROUP BY ALL
), delays AS (
    SELECT *, first_load::DATE - transaction_ts::DATE AS delay
    FROM sales JOIN first_loads USING (transaction_id) WHERE transaction_ts IS NOT NULL
)
SELECT store_id, count(*) AS sale_count,
    avg((delay <= 1)::INT) AS share_within_1d, avg((delay <= 2)::INT) AS share_within_2d,
    avg((delay <= 7)::INT) AS share_within_7d, avg((delay <= 30)::INT) AS share_within_30d,
    coalesce(sum(amount_cents) FILTER (delay > 1), 0)::BIGINT AS late_revenue_cents,
    count(*) FILTER (transaction_ts > first_load) AS dated_after_load
FROM delays GROUP BY ALL
