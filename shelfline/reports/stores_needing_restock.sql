SELECT store_id, count(*) AS positions, count(*) FILTER (q = 0) AS out_of_stock,
    count(*) FILTER (q > 0 AND q <= r) AS low_stock, count(*) FILTER (q > 3 * r) AS overstocked,
    count(*) FILTER (q <= r) AS needs_reorder, needs_reorder / count(*) AS reorder_share,
    count(*) FILTER (last_stock_update IS NULL OR last_stock_update < '2023-02-01') AS stale_positions
FROM positions GROUP BY store_id
