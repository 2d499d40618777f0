SELECT product_id, revenue_cents, revenue_rank, running / overall AS cumulative_share,
    CASE WHEN 100 * (running - revenue_cents) < 80 * overall THEN 'A'
         WHEN 100 * (running - revenue_cents) < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, sum(amount_cents)::BIGINT AS revenue_cents, row_number() OVER ranking AS revenue_rank,
        sum(revenue_cents) OVER ranking AS running, sum(revenue_cents) OVER () AS overall
    FROM sales WHERE product_id IS NOT NULL GROUP BY product_id HAVING revenue_cents > 0
    WINDOW ranking AS (ORDER BY revenue_cents DESC, product_id))
