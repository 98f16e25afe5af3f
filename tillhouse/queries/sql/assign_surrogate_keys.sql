SELECT 'customer' AS dimension, customer_id AS business_key, min(line_id) AS first_line_id,
       (SELECT coalesce(max(customer_key), 0) FROM star_customer)
       + row_number() OVER (ORDER BY min(line_id)) AS surrogate_key
FROM lines ANTI JOIN star_customer USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, min(line_id),
       (SELECT coalesce(max(product_key), 0) FROM star_product) + row_number() OVER (ORDER BY min(line_id))
FROM lines ANTI JOIN star_product USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
