WITH landed AS (
    SELECT order_id, sum(revenue) AS revenue,
           count(DISTINCT (customer_id, product_id, city, postal_code, order_date, ship_date, ship_mode)) AS sales
    FROM keyed_lines GROUP BY ALL
),
stored AS (SELECT order_id, count(*) AS facts, sum(revenue) AS revenue FROM fact_sales GROUP BY ALL)
SELECT order_id,
       CASE WHEN facts IS NULL THEN 'inserted' WHEN sales = 1 THEN 'updated' ELSE 'ambiguous' END AS outcome,
       sales AS source_rows, coalesce(facts, sales) AS fact_rows,
       (CASE WHEN facts IS NULL THEN landed.revenue
             WHEN sales = 1 THEN landed.revenue * facts
             ELSE stored.revenue END)::DECIMAL(28, 4) AS revenue
FROM landed LEFT JOIN stored USING (order_id)
