WITH periods AS (
    SELECT store_id, product_id, last_stock_update AS opened_at, lead(last_stock_update) OVER position AS closed_at,
        stock_quantity AS opening_quantity, lead(stock_quantity) OVER position AS closing_quantity
    FROM series
    WINDOW position AS (PARTITION BY store_id, product_id ORDER BY last_stock_update)
    QUALIFY closed_at IS NOT NULL
), ledger AS (
    SELECT periods.*, count(transaction_id) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units_sold
    FROM periods
    LEFT JOIN sales ON sales.store_id = periods.store_id AND sales.product_id = periods.product_id
        AND transaction_ts >= opened_at AND transaction_ts < closed_at
    GROUP BY ALL
)
SELECT *, closing_quantity::BIGINT - opening_quantity + units_sold AS unexplained_units FROM ledger
