SELECT as_of, product_id, product_key, product_name, subcategory_name, member_name AS category_name,
       count(*) OVER (PARTITION BY as_of, product_id) AS versions_in_force
FROM (SELECT make_date(year, 1, 1) AS as_of FROM range(2023, 2027) AS years(year))
JOIN dim_product p ON p.effective_from <= as_of AND p.effective_to > as_of
LEFT JOIN dim_subcategory USING (subcategory_key)
LEFT JOIN dim_names ON member_key = category_key
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY as_of, product_id ORDER BY p.effective_from DESC, product_key DESC) = 1
