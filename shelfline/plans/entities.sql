-- The named queries that the SQL definitions share. The session time zone must be UTC.
-- tie ranks the rows of a table column by column, nulls lowest; the greater one wins a tie for latest.
WITH lines AS (
    SELECT *, row_number() OVER () AS tie
    FROM (
        SELECT * REPLACE (
            clean_id(transaction_id) AS transaction_id, clean_id(account_id) AS account_id,
            clean_id(product_id) AS product_id, clean_id(store_id) AS store_id)
        FROM bronze_transactions ORDER BY ALL NULLS FIRST)
), sales AS (
    SELECT * FROM lines WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingestion_timestamp DESC, tie DESC) = 1
), readings AS (
    SELECT *, row_number() OVER () AS tie, stock_quantity::BIGINT AS q, reorder_level::BIGINT AS r,
        CASE WHEN q > 3 * r THEN 'OVERSTOCKED' WHEN q = 0 THEN 'OUT_OF_STOCK'
             WHEN q <= r THEN 'LOW_STOCK' ELSE 'NORMAL' END AS stock_status
    FROM (
        SELECT * REPLACE (
            clean_id(inventory_id) AS inventory_id, clean_id(product_id) AS product_id,
            clean_id(store_id) AS store_id)
        FROM bronze_inventory ORDER BY ALL NULLS FIRST)
    WHERE inventory_id || product_id || store_id IS NOT NULL AND stock_quantity >= 0 AND reorder_level >= 0
), positions AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id ORDER BY last_stock_update DESC NULLS LAST, tie DESC) = 1
), series AS (
    SELECT * FROM readings WHERE last_stock_update IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id, last_stock_update ORDER BY tie DESC) = 1
), product_versions AS (
    SELECT *, row_number() OVER () AS tie, coalesce(__END_AT, 'infinity') AS ends_at,
        product_name IS NOT NULL AND unit_price > 0 AS is_kept
    FROM (
        SELECT * REPLACE (clean_id(product_id) AS product_id)
        FROM bronze_product_catalog ORDER BY ALL NULLS FIRST)
    WHERE product_id IS NOT NULL
), products AS (
    SELECT * FROM product_versions WHERE __END_AT IS NULL AND is_kept
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY __START_AT DESC, tie DESC) = 1
), account_versions AS (
    SELECT *, row_number() OVER () AS tie, coalesce(__END_AT, 'infinity') AS ends_at,
        NOT IsDeleted AND clean_id(Name) IS NOT NULL AS is_kept,
        to_number(AnnualRevenue) AS revenue, to_integer(NumberOfEmployees) AS employees,
        CASE WHEN revenue >= 1e8 OR employees >= 5000 THEN 'Enterprise'
             WHEN revenue >= 1e7 OR employees >= 500 THEN 'Large'
             WHEN revenue >= 1e6 OR employees >= 50 THEN 'Medium' ELSE 'Small' END AS tier,
        BillingStreet || BillingCity || BillingState || BillingCountry IS NOT NULL AS full_billing,
        ShippingStreet || ShippingCity || ShippingState || ShippingCountry IS NOT NULL AS full_shipping
    FROM (SELECT * REPLACE (clean_id(Id) AS Id) FROM bronze_account ORDER BY ALL NULLS FIRST)
    WHERE Id IS NOT NULL
), accounts AS (
    SELECT * FROM account_versions WHERE __END_AT IS NULL AND is_kept
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY __START_AT DESC, tie DESC) = 1
), latest_uploads AS (
    SELECT * FROM transaction_files QUALIFY upload_id = max(upload_id) OVER (PARTITION BY file_name)
), csv_lines AS (
    SELECT upload_id, file_name, line_number,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM (
        SELECT upload_id, file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_number
        FROM (
            SELECT *, regexp_split_to_array(ltrim(content, chr(65279)), '\r\n|\r|\n') AS parts
            FROM transaction_files))
    WHERE trim(line, ' ') <> ''
), csv_headers AS (
    SELECT upload_id, min(line_number) AS header_line,
        list_transform(arg_min(fields, line_number), lambda field: lower(strip(field))) AS names
    FROM csv_lines GROUP BY upload_id
), csv_records AS (
    SELECT upload_id, file_name, line_number, names, fields,
        nullif(fields[list_position(names, 'transaction_id')], '') AS transaction_id
    FROM csv_lines JOIN csv_headers USING (upload_id) WHERE line_number > header_line
)
