SELECT transaction_id, count(*) AS copies, count(DISTINCT source_file) AS source_files,
    count(DISTINCT (account_id, product_id, store_id, quantity, amount_cents, discount_pct, payment_method,
                    transaction_ts)) AS variants,
    min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion,
    first(source_file ORDER BY ingestion_timestamp, source_file) AS first_file
FROM lines WHERE transaction_id IS NOT NULL GROUP BY ALL HAVING copies > 1
