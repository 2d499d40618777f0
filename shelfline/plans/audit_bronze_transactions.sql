SELECT count(*) AS total_records, count(DISTINCT transaction_id) AS unique_transactions,
    min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion
FROM bronze_transactions
