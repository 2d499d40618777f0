WITH versions(dataset, record_id, starts_at, ends_at) AS (
    SELECT 'accounts', Id, __START_AT, ends_at FROM account_versions
    UNION ALL SELECT 'products', product_id, __START_AT, ends_at FROM product_versions
), spans AS (
    SELECT *, max(ends_at) FILTER (ends_at > starts_at) OVER (
        PARTITION BY dataset, record_id ORDER BY starts_at, ends_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM (SELECT *, count(*) AS copies FROM versions GROUP BY ALL)
)
SELECT dataset, record_id, sum(copies)::BIGINT AS version_rows,
    sum(if(isinf(ends_at), copies, 0))::BIGINT AS open_rows,
    count(*) FILTER (ends_at <= starts_at) AS empty_spans,
    count(*) FILTER (ends_at > starts_at AND starts_at > reach) AS gap_count,
    count(*) FILTER (ends_at > starts_at AND starts_at < reach) AS overlap_count
FROM spans GROUP BY ALL HAVING open_rows > 1 OR empty_spans + gap_count + overlap_count > 0
