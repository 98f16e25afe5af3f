SELECT (3 - bit_count(grouping(member_name, subcategory_name, product_id)))::INT AS depth,
       member_name AS category_name, subcategory_name, product_id, count(*) AS fact_rows,
       sum(revenue)::DECIMAL(28, 4) AS revenue, sum(profit)::DECIMAL(28, 4) AS profit,
       sum(profit)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE AS margin
FROM fact_sales JOIN dim_product USING (product_key) JOIN dim_subcategory USING (subcategory_key)
JOIN dim_names ON member_key = category_key
GROUP BY ROLLUP (member_name, subcategory_name, product_id) HAVING count(*) > 0
