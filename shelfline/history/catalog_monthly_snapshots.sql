SELECT month::DATE AS snapshot_date, strip_upper(category) AS category, price_tier(unit_price) AS price_tier,
    count(*) AS products, count(*) FILTER (is_active) AS active_products, avg(unit_price) AS mean_price
FROM (
    SELECT * FROM product_versions
    JOIN generate_series(DATE '2022-10-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS months(month)
        ON __START_AT <= month AND month < ends_at
    WHERE is_kept
    QUALIFY row_number() OVER (PARTITION BY month, product_id ORDER BY __START_AT DESC, tie DESC) = 1)
GROUP BY ALL
