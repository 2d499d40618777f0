WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT (account_id, store_id, transaction_ts) AS basket, product_id FROM sales
        WHERE quantity > 0 AND account_id || store_id || product_id IS NOT NULL AND transaction_ts IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    pair_baskets * (SELECT count(DISTINCT basket) FROM items) / (baskets_a * baskets_b) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b HAVING pair_baskets >= 3
