SELECT store_id, product_id, stock_quantity,
    sum(if(transaction_ts::DATE BETWEEN '2023-10-01' AND '2023-12-31', quantity, 0))::BIGINT AS units_sold,
    92 * q / nullif(units_sold, 0) AS days_of_cover, max(transaction_ts) AS last_sold_at,
    q > 0 AND units_sold = 0 AS is_dead_stock
FROM positions LEFT JOIN (SELECT * FROM sales WHERE quantity > 0) USING (store_id, product_id)
GROUP BY store_id, product_id, stock_quantity, q
