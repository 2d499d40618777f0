SELECT product_id, strip_title(supplier_name) AS supplier_name, count(*) AS stores,
    count(*) FILTER (q = 0) AS stores_out, sum(r - q)::BIGINT AS shortfall_units,
    sum((r - q) * unit_price) AS shortfall_value
FROM positions JOIN products USING (product_id) WHERE is_active AND q <= r
GROUP BY product_id, products.supplier_name
