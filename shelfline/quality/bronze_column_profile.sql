WITH cells AS (
    SELECT 'bronze_transactions' AS table_name, *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM bronze_transactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'bronze_inventory', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM bronze_inventory) ON COLUMNS(*))
    UNION ALL
    SELECT 'bronze_product_catalog', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM bronze_product_catalog) ON COLUMNS(*))
    UNION ALL
    SELECT 'bronze_account', *
    FROM (UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM bronze_account) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, count(*) AS total_rows, count(*) - count(cell) AS null_values,
    count(DISTINCT cell) AS distinct_values,
    if(is_text, count(*) FILTER (strip(cell) = ''), NULL) AS blank_values,
    if(is_text, count(*) FILTER (clean_id(cell) <> cell), NULL) AS padded_values,
    if(is_text, max(length(cell)), NULL)::INT AS max_length
FROM (SELECT *, value[1] = 'VARCHAR' AS is_text, value[2] AS cell FROM cells)
GROUP BY table_name, name, is_text
