WITH donors AS (
    SELECT product_id, store_id AS from_store, q - 3 * r AS surplus,
        sum(surplus) OVER (PARTITION BY product_id ORDER BY surplus DESC, store_id) AS given
    FROM positions WHERE surplus > 0
), receivers AS (
    SELECT product_id, store_id AS to_store, r - q AS need,
        sum(need) OVER (PARTITION BY product_id ORDER BY need DESC, store_id) AS taken
    FROM positions WHERE need > 0
)
SELECT product_id, from_store, to_store,
    (least(given, taken) - greatest(given - surplus, taken - need))::BIGINT AS units
FROM donors JOIN receivers USING (product_id) WHERE units > 0
