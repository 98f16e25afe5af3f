WITH absent AS (
    SELECT DISTINCT ON (product_id) product_id, product_key, product_name
    FROM dim_product ANTI JOIN lines USING (product_id)
    WHERE is_current AND product_id IS NOT NULL ORDER BY product_key DESC
)
SELECT absent.*, count(order_date_key) AS fact_rows, max(order_date_key) AS last_order_date_key,
       coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue
FROM absent LEFT JOIN named_facts USING (product_id) GROUP BY ALL
