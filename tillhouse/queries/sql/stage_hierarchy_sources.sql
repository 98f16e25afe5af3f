SELECT DISTINCT 'country' AS dimension, country FROM lines
UNION ALL BY NAME SELECT DISTINCT 'city' AS dimension, city, postal_code, state FROM lines
UNION ALL BY NAME SELECT DISTINCT 'category' AS dimension, category FROM lines
UNION ALL BY NAME SELECT DISTINCT 'subcategory' AS dimension, sub_category, category FROM lines
UNION ALL BY NAME SELECT DISTINCT 'segment' AS dimension, segment FROM lines
