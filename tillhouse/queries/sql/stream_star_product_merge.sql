SELECT product_key AS prior_key, product_id,
       if(line_id IS NULL, d.product_name, s.product_name) AS product_name,
       if(line_id IS NULL, d.category, s.category) AS category,
       if(line_id IS NULL, d.sub_category, s.sub_category) AS sub_category, line_id AS source_line_id
FROM star_product d FULL JOIN last_products s USING (product_id)
