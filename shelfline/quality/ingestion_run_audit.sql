SELECT ingestion_timestamp, count(DISTINCT source_file) AS source_files, count(*) AS total_records,
    count(DISTINCT transaction_id) AS unique_transactions,
    count(DISTINCT transaction_id) FILTER (ingestion_timestamp = first_seen) AS new_transactions,
    count(_rescued_data) AS rescued_records,
    count(*) FILTER (ingestion_timestamp > transaction_ts + INTERVAL 48 HOURS) AS late_records
FROM (
    SELECT *, min(ingestion_timestamp) OVER (PARTITION BY transaction_id) AS first_seen FROM bronze_transactions)
GROUP BY ALL
