WITH files AS (
    SELECT upload_id, uploaded_at, coalesce(names, []) AS header,
        ['transaction_id', 'account_id', 'product_id', 'store_id', 'quantity', 'amount_cents',
         'discount_pct', 'payment_method', 'transaction_ts'] AS expected
    FROM latest_uploads LEFT JOIN csv_headers USING (upload_id)
)
SELECT array_to_string(header, ',') AS header_layout, count(DISTINCT upload_id) AS source_files,
    min(uploaded_at) AS first_uploaded_at, count(fields) AS total_records,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records,
    array_to_string(list_sort(list_distinct([c FOR c IN header IF c NOT IN expected])), ',') AS added_columns,
    array_to_string(list_sort([c FOR c IN expected IF c NOT IN header]), ',') AS missing_columns
FROM files LEFT JOIN csv_records USING (upload_id) GROUP BY header, expected
