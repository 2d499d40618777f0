WITH account_steps AS (
    SELECT * EXCLUDE (Id, __END_AT, tie, ends_at, is_kept, revenue, employees, tier, full_billing, full_shipping),
        Id AS record_id
    FROM account_versions WHERE ends_at > __START_AT QUALIFY tie = max(tie) OVER (PARTITION BY Id, __START_AT)
), product_steps AS (
    SELECT * EXCLUDE (product_id, __END_AT, tie, ends_at, is_kept), product_id AS record_id
    FROM product_versions WHERE ends_at > __START_AT
    QUALIFY tie = max(tie) OVER (PARTITION BY product_id, __START_AT)
), cells AS (
    SELECT 'accounts' AS dataset, *
    FROM (SELECT __START_AT, COLUMNS(* EXCLUDE (__START_AT))::VARCHAR FROM account_steps)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (record_id, __START_AT))))
    UNION ALL BY NAME
    SELECT 'products' AS dataset, *
    FROM (SELECT __START_AT, COLUMNS(* EXCLUDE (__START_AT))::VARCHAR FROM product_steps)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (record_id, __START_AT))))
), cleaning AS (
    SELECT *, CASE
        WHEN column_name SIMILAR TO 'category|.*PostalCode' THEN strip_upper(raw)
        WHEN column_name SIMILAR TO 'Name|.*(City|State|Country|_name)|subcategory|brand' THEN strip_title(raw)
        WHEN column_name SIMILAR TO 'Type|AccountSource|Industry|Website|Phone|Fax|.*Street' THEN strip(raw)
        ELSE raw END AS cleaned
    FROM cells
), changes AS (
    SELECT *, cleaned IS NOT DISTINCT FROM lag(cleaned) OVER history AS is_cosmetic FROM cleaning
    WINDOW history AS (PARTITION BY dataset, column_name, record_id ORDER BY __START_AT)
    QUALIFY row_number() OVER history > 1 AND raw IS DISTINCT FROM lag(raw) OVER history
)
SELECT dataset, column_name, count(*) AS changes, count(*) FILTER (is_cosmetic) AS cosmetic_changes,
    count(DISTINCT record_id) AS records, max(__START_AT) AS last_changed_at
FROM changes GROUP BY ALL
