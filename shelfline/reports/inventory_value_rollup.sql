SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category'
        ELSE 'total' END AS rollup_level,
    category, subcategory, count(*) AS positions, sum(q)::BIGINT AS units, sum(q * unit_price) AS stock_value,
    sum(greatest(q - 3 * r, 0) * unit_price) AS excess_value
FROM (
    SELECT strip_upper(category) AS category, strip_title(subcategory) AS subcategory, q, r, unit_price
    FROM positions JOIN products USING (product_id))
GROUP BY ROLLUP (category, subcategory) HAVING count(*) > 0
