WITH normalized AS (
    SELECT order_id, product_id, count(*) AS facts, sum(revenue) AS revenue FROM named_facts GROUP BY ALL
),
star AS (
    SELECT order_id, product_id, count(*) AS facts, sum(revenue) AS revenue
    FROM star_sales LEFT JOIN star_product USING (product_key) GROUP BY ALL
)
SELECT coalesce(n.order_id, s.order_id) AS order_id, coalesce(n.product_id, s.product_id) AS product_id,
       CASE WHEN s.facts IS NULL THEN 'only_normalized' WHEN n.facts IS NULL THEN 'only_star'
            WHEN n.facts <> s.facts THEN 'row_count'
            WHEN coalesce(n.revenue, 0) <> coalesce(s.revenue, 0) THEN 'revenue' END AS status,
       coalesce(n.facts, 0) AS normalized_rows, coalesce(s.facts, 0) AS star_rows,
       coalesce(n.revenue, 0)::DECIMAL(28, 4) AS normalized_revenue,
       coalesce(s.revenue, 0)::DECIMAL(28, 4) AS star_revenue
FROM normalized n FULL JOIN star s
    ON n.order_id IS NOT DISTINCT FROM s.order_id AND n.product_id IS NOT DISTINCT FROM s.product_id
WHERE status IS NOT NULL
