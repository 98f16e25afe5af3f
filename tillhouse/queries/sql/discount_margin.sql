SELECT sub_category,
       CASE WHEN discount IS NULL THEN 'unknown' WHEN discount <= 0 THEN 'none' WHEN discount <= 0.2 THEN 'low'
            WHEN discount <= 0.4 THEN 'medium' ELSE 'high' END AS discount_band,
       count(*) AS fact_rows, count(*) FILTER (profit < 0) AS loss_rows,
       sum(revenue)::DECIMAL(28, 4) AS revenue, sum(profit)::DECIMAL(28, 4) AS profit,
       sum(profit)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE AS margin
FROM star_sales JOIN star_product USING (product_key)
WHERE revenue IS NOT NULL AND profit IS NOT NULL GROUP BY ALL
