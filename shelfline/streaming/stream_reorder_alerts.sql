WITH counted AS (
    SELECT *, count(*) FILTER (q > r) OVER in_time AS recoveries,
        min(last_stock_update) FILTER (q > r) OVER (in_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
            AS cleared_at
    FROM series WINDOW in_time AS (PARTITION BY store_id, product_id ORDER BY last_stock_update)
)
SELECT store_id, product_id, min(last_stock_update) AS raised_at,
    arg_min(stock_quantity, last_stock_update) AS stock_quantity,
    arg_min(reorder_level, last_stock_update) AS reorder_level, cleared_at, bool_or(q = 0) AS ran_out
FROM counted WHERE q <= r GROUP BY store_id, product_id, recoveries, cleared_at
