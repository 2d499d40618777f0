WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY last_stock_update)
        - row_number() OVER (PARTITION BY store_id, product_id, stock_status ORDER BY last_stock_update) AS island
    FROM series
)
SELECT store_id, product_id, min(last_stock_update) AS valid_from,
    lead(valid_from) OVER (PARTITION BY store_id, product_id ORDER BY valid_from) AS valid_to,
    stock_status, count(*) AS readings, min(stock_quantity) AS lowest_quantity
FROM islands GROUP BY store_id, product_id, stock_status, island
