SELECT product_key AS prior_key,
       d.product_id,
       if(s.product_id IS NULL, d.product_name, s.product_name) AS product_name,
       if(s.product_id IS NULL, d.category, s.category) AS category,
       if(s.product_id IS NULL, d.sub_category, s.sub_category) AS sub_category,
       is_current, effective_from, strftime(effective_to, '%Y-%m-%d %H:%M:%S.%g') AS effective_to,
       if(s.product_id IS NULL, 'kept', 'updated') AS action
FROM star_product d LEFT JOIN last_products s ON s.product_id = d.product_id
UNION ALL
SELECT NULL, *, true, TIMESTAMP '2027-01-01', '9999-12-31 23:59:59.999', 'inserted'
FROM (
    SELECT product_id, product_name, category, sub_category FROM last_products ANTI JOIN star_product USING (product_id)
    UNION SELECT product_id, product_name, category, sub_category FROM lines WHERE product_id IS NULL
)
