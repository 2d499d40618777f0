WITH purchases AS (
    SELECT *, min(month_of(transaction_ts)) OVER (PARTITION BY account_id) AS cohort_month
    FROM sales WHERE quantity > 0 AND account_id IS NOT NULL AND transaction_ts IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT account_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_of(transaction_ts))::INT AS months_later,
    count(DISTINCT account_id) AS active_accounts, cohort_size, active_accounts / cohort_size AS retention,
    coalesce(sum(amount_cents), 0)::BIGINT AS revenue_cents
FROM purchases JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_later, cohort_size
