WITH sold AS (
    SELECT member_name AS state, year(day)::INT AS order_year, product_id,
           coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue
    FROM fact_sales JOIN calendar ON date_key = order_date_key
    JOIN dim_product USING (product_key) JOIN dim_city USING (city_key) JOIN dim_names ON member_key = state_key
    WHERE product_id IS NOT NULL AND member_name IS NOT NULL GROUP BY ALL
)
SELECT state, order_year,
       (row_number() OVER (PARTITION BY state, order_year ORDER BY revenue DESC, product_id))::INT AS position,
       product_id, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY state, order_year), 0)::DOUBLE AS revenue_share
FROM sold QUALIFY position <= 5
