WITH priced AS (
    FROM product_versions WHERE unit_price > 0
), moments AS (
    SELECT product_id, __START_AT AS moment FROM priced
    UNION
    SELECT product_id, __END_AT FROM priced WHERE __END_AT IS NOT NULL
), prices AS (
    SELECT moments.product_id, moment, unit_price
    FROM moments
    LEFT JOIN priced ON priced.product_id = moments.product_id AND __START_AT <= moment AND moment < ends_at
    QUALIFY row_number() OVER (PARTITION BY moments.product_id, moment ORDER BY __START_AT DESC, tie DESC) = 1
), changes AS (
    FROM prices QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY product_id ORDER BY moment)
)
SELECT product_id, moment AS valid_from, lead(moment) OVER (PARTITION BY product_id ORDER BY moment) AS valid_to,
    unit_price AS list_price
FROM changes QUALIFY list_price IS NOT NULL
