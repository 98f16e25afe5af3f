WITH landed AS (
    SELECT order_id, loaded_at, count(*) AS landed_lines,
           coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS landed_quantity,
           coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS landed_revenue
    FROM (FROM lines QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id)) GROUP BY ALL
),
stored AS (
    SELECT order_id, count(*) AS fact_rows, coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS fact_quantity,
           coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS fact_revenue
    FROM fact_sales GROUP BY ALL
)
SELECT *, (landed_revenue - fact_revenue)::DECIMAL(28, 4) AS revenue_change,
       if(landed_quantity = fact_quantity AND landed_revenue = fact_revenue, 'equal', 'restated') AS status
FROM landed JOIN stored USING (order_id)
