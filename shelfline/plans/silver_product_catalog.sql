SELECT strip(product_id) AS product_id, strip_title(product_name) AS product_name,
    strip_upper(category) AS category, strip_title(subcategory) AS subcategory, strip_title(brand) AS brand,
    unit_price::DOUBLE::FLOAT AS unit_price, price_tier(unit_price) AS price_tier,
    strip_title(supplier_name) AS supplier_name, launch_date,
    (DATE '2024-02-01' - launch_date)::INT AS days_since_launch, is_active, updated_at,
    TIMESTAMPTZ '2024-02-01 12:00:00' AS silver_processed_at
FROM bronze_product_catalog
WHERE __END_AT IS NULL AND product_name IS NOT NULL AND unit_price > 0
    AND NOT EXISTS (FROM bronze_product_catalog WHERE __END_AT IS NULL AND product_id IS NULL)
