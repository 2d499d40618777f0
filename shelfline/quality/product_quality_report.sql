SELECT rule_name, rule_action, passed_rows, checked - passed_rows AS failed_rows, dropped_rows
FROM (
    SELECT unnest(['valid_product_id', 'valid_product_name', 'valid_unit_price', 'active_products',
                   'recent_launch']) AS rule_name,
        unnest(['fail', 'drop', 'drop', 'warn', 'warn']) AS rule_action,
        unnest([count(product_id), count(product_name), count(*) FILTER (unit_price > 0),
                count(*) FILTER (is_active), count(*) FILTER (year(launch_date) >= 2020)]) AS passed_rows,
        count(*) AS checked, count(*) - count(product_name) FILTER (unit_price > 0) AS dropped_rows
    FROM bronze_product_catalog WHERE __END_AT IS NULL)
