WITH texts AS (
    SELECT 'accounts' AS dataset, column_name, raw
    FROM (SELECT * FROM bronze_account WHERE __END_AT IS NULL) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        Id, Name, Type, AccountSource, Industry, Website, Phone, Fax,
        BillingStreet, BillingCity, BillingState, BillingCountry, BillingPostalCode,
        ShippingStreet, ShippingCity, ShippingState, ShippingCountry, ShippingPostalCode))
    UNION ALL
    SELECT 'inventory', column_name, raw
    FROM bronze_inventory UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (inventory_id, product_id, store_id, warehouse_location))
    UNION ALL
    SELECT 'products', column_name, raw
    FROM (SELECT * FROM bronze_product_catalog WHERE __END_AT IS NULL) UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (product_id, product_name, category, subcategory, brand, supplier_name))
), cleaning AS (
    SELECT *, CASE
        WHEN column_name SIMILAR TO 'category|.*PostalCode' THEN strip_upper(raw)
        WHEN column_name SIMILAR TO 'Name|.*(City|State|Country|_name)|subcategory|brand' THEN strip_title(raw)
        ELSE strip(raw) END AS cleaned
    FROM texts
)
SELECT dataset, column_name, count(raw) AS filled_values, count(*) FILTER (raw <> cleaned) AS changed_values,
    count(*) FILTER (cleaned = '') AS empty_values, count(DISTINCT raw) AS distinct_before,
    count(DISTINCT cleaned) AS distinct_after
FROM cleaning GROUP BY ALL
