WITH monthly AS (
    SELECT category, date_trunc('month', day)::DATE AS order_month,
           coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue
    FROM star_sales JOIN star_product USING (product_key) JOIN calendar ON date_key = order_date_key
    GROUP BY ALL
)
SELECT m.*,
       (sum(m.revenue) OVER (PARTITION BY m.category, year(m.order_month) ORDER BY m.order_month))::DECIMAL(28, 4)
           AS ytd_revenue,
       earlier.revenue AS prior_year_revenue,
       (m.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0)::DOUBLE AS growth
FROM monthly m LEFT JOIN monthly earlier
    ON earlier.category IS NOT DISTINCT FROM m.category AND earlier.order_month = m.order_month - INTERVAL 1 YEAR
