WITH sales AS (
    SELECT DISTINCT order_id, customer_id, product_id, postal_code,
           order_date_key, ship_date_key, ship_mode
    FROM complete_lines JOIN last_locations USING (country, region, state, city, postal_code)
),
stored_sales AS (
    SELECT order_id, customer_id, product_id, postal_code,
           order_date_key, ship_date_key, member_name AS ship_mode
    FROM star_sales
    LEFT JOIN star_customer USING (customer_key)
    LEFT JOIN star_product USING (product_key)
    LEFT JOIN star_location USING (location_key)
    LEFT JOIN dim_names ON member_key = ship_mode_key
),
-- What each table is matched on, for its stored rows and for the rows that the lines bring.
stored AS (
    SELECT 'customer' AS table_name, customer_id AS member FROM star_customer
    UNION ALL SELECT 'product', product_id FROM star_product
    UNION ALL SELECT 'location', postal_code FROM star_location
    UNION ALL SELECT 'ship_mode', NULL FROM dim_names WHERE dimension = 'ship_mode'
    UNION ALL SELECT 'sales', to_json(stored_sales)::TEXT FROM stored_sales
),
brought AS (
    SELECT 'customer' AS table_name, customer_id AS member FROM last_customers
    UNION ALL SELECT 'product', product_id FROM last_products
    UNION ALL SELECT 'location', postal_code FROM last_locations
    UNION ALL SELECT 'customer', NULL FROM lines WHERE customer_id IS NULL
        GROUP BY customer_name, segment
    UNION ALL SELECT 'product', NULL FROM lines WHERE product_id IS NULL
        GROUP BY product_name, category, sub_category
    UNION ALL SELECT 'location', NULL FROM lines WHERE postal_code IS NULL
        GROUP BY country, region, state, city
    UNION ALL SELECT 'ship_mode', NULL FROM new_names WHERE dimension = 'ship_mode'
    UNION ALL SELECT 'date', NULL FROM calendar
    UNION ALL SELECT 'sales', to_json(sales)::TEXT FROM sales
),
outcomes AS (
    SELECT table_name, 'inserted' AS action FROM brought ANTI JOIN stored USING (table_name, member)
    UNION ALL SELECT table_name, 'updated' FROM stored SEMI JOIN brought USING (table_name, member)
    UNION ALL SELECT table_name, 'kept' FROM stored ANTI JOIN brought USING (table_name, member)
)
SELECT position, table_name, 'success' AS status,
       count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS updated, count(action) AS total_rows
FROM (VALUES
    (1, 'customer'), (2, 'product'), (3, 'location'), (4, 'ship_mode'), (5, 'date'), (6, 'sales')
) AS steps(position, table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY position, table_name
