SELECT month_of(transaction_ts) AS sale_month,
    if(account_id IS NULL, 'Anonymous', coalesce(tier, 'Unknown')) AS account_tier, count(*) AS sale_count,
    count(DISTINCT account_id) AS accounts, coalesce(sum(amount_cents), 0)::BIGINT AS revenue_cents
FROM (
    SELECT sales.*, tier
    FROM sales LEFT JOIN account_versions AS version ON Id = account_id AND NOT IsDeleted
        AND __START_AT <= transaction_ts AND transaction_ts < ends_at
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY __START_AT DESC, version.tie DESC) = 1)
GROUP BY ALL
