WITH entries AS (
    SELECT *, try_cast(_rescued_data AS JSON) AS rescued, rescued ->> 'quantity' AS units,
        rescued ->> 'amount_cents' AS amount, regexp_replace(rescued ->> 'discount_pct', '%$', '') AS discount,
        rescued ->> 'transaction_ts' AS sold_at
    FROM bronze_transactions WHERE _rescued_data IS NOT NULL
), repaired AS (
    SELECT transaction_id, source_file,
        coalesce(quantity, if(strict_double(units) IS NULL, NULL, to_integer(units))) AS quantity,
        coalesce(amount_cents, if(strict_double(amount) IS NULL, NULL, to_integer(amount))) AS amount_cents,
        coalesce(discount_pct, strict_double(discount)) AS discount_pct,
        coalesce(transaction_ts, if(length(sold_at) = 19, try_strptime(sold_at, '%d/%m/%Y %H:%M:%S'), NULL))
            AS transaction_ts,
        list_count([quantity, amount_cents, discount_pct, epoch(transaction_ts)]) AS filled_before
    FROM entries
)
SELECT * EXCLUDE (filled_before),
    (list_count([quantity, amount_cents, discount_pct, epoch(transaction_ts)]) - filled_before)::INT
        AS repaired_values
FROM repaired
