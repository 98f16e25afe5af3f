SELECT DISTINCT 'customer' AS dimension, customer_id, customer_name, segment FROM lines
UNION ALL BY NAME
SELECT DISTINCT 'product' AS dimension, product_id, product_name, category, sub_category FROM lines
UNION ALL BY NAME
SELECT DISTINCT 'location' AS dimension, country, region, state, city, postal_code FROM lines
UNION ALL BY NAME
SELECT DISTINCT 'ship_mode' AS dimension, ship_mode FROM lines
