WITH subcategories AS (SELECT DISTINCT sub_category, category FROM lines WHERE category IS NOT NULL)
SELECT dimension AS table_name, 1 AS attempt,
       (SELECT count(*) FROM landed_names n WHERE n.dimension = d.dimension) AS row_count
FROM (VALUES ('country'), ('region'), ('state'), ('category'), ('segment'), ('ship_mode')) d(dimension)
UNION ALL SELECT 'date', 1, count(*) FROM calendar
UNION ALL SELECT 'city', 1, count(*)
    FROM (SELECT DISTINCT city, postal_code, state FROM lines WHERE state IS NOT NULL)
UNION ALL SELECT 'subcategory', 1, count(*) FROM subcategories
UNION ALL SELECT 'product', 2, count(*)
    FROM (SELECT DISTINCT product_id, product_name, sub_category FROM lines)
    JOIN subcategories USING (sub_category)
UNION ALL SELECT 'customer', 2, count(*)
    FROM (SELECT DISTINCT customer_id, customer_name, segment FROM lines WHERE segment IS NOT NULL)
UNION ALL SELECT 'sales', 2, count(*) FROM first_load_sales
