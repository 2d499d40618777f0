SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY revenue_cents DESC, account_id) AS owner_rank
FROM (
    SELECT Id AS account_id, clean_id(OwnerId) AS owner_id,
        (DATE '2024-02-01' - LastActivityDate)::INT AS days_since_last_activity,
        (DATE '2024-02-01' - max(transaction_ts::DATE) FILTER (quantity > 0))::INT AS days_since_last_purchase,
        coalesce(sum(amount_cents), 0)::BIGINT AS revenue_cents
    FROM accounts LEFT JOIN sales ON sales.account_id = Id GROUP BY ALL)
WHERE coalesce(days_since_last_activity > 90, true) AND coalesce(days_since_last_purchase > 90, true)
