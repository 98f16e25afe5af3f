SELECT order_id, ordered.day AS order_date, shipped.day AS ship_date, modes.member_name AS ship_mode,
       customer_id, customer_name, segments.member_name AS segment,
       product_id, product_name, subcategory_name AS sub_category, categories.member_name AS category,
       city_name AS city, postal_code, states.member_name AS state, quantity, discount, revenue, profit, cost
FROM fact_sales
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_subcategory USING (subcategory_key)
LEFT JOIN dim_city USING (city_key)
LEFT JOIN dim_names modes ON modes.member_key = ship_mode_key
LEFT JOIN dim_names segments ON segments.member_key = segment_key
LEFT JOIN dim_names categories ON categories.member_key = category_key
LEFT JOIN dim_names states ON states.member_key = state_key
LEFT JOIN calendar ordered ON ordered.date_key = order_date_key
LEFT JOIN calendar shipped ON shipped.date_key = ship_date_key
