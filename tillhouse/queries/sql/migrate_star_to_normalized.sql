SELECT order_id, order_date_key, ship_date_key, member_name AS ship_mode, customer_id, customer_name, segment,
       product_id, product_name, sub_category, category, city, postal_code, state,
       quantity, discount, revenue, profit, cost
FROM star_sales
JOIN star_customer USING (customer_key)
JOIN star_product USING (product_key)
JOIN star_location USING (location_key)
JOIN dim_names ON member_key = ship_mode_key AND dimension = 'ship_mode'
WHERE segment || sub_category || category || state IS NOT NULL
