WITH used AS (
    SELECT 'fact_sales' AS table_name, key_column, key, revenue FROM fact_sales UNPIVOT (key FOR key_column IN (
        customer_key, product_key, city_key, order_date_key, ship_date_key, ship_mode_key))
    UNION ALL SELECT 'star_sales', key_column, key, revenue FROM star_sales UNPIVOT (key FOR key_column IN (
        customer_key, product_key, location_key, order_date_key, ship_date_key, ship_mode_key))
),
pointers(table_name, key_column, target) AS (VALUES
    ('fact_sales', 'customer_key', 'dim_customer'), ('star_sales', 'customer_key', 'star_customer'),
    ('fact_sales', 'product_key', 'dim_product'), ('star_sales', 'product_key', 'star_product'),
    ('fact_sales', 'city_key', 'dim_city'), ('star_sales', 'location_key', 'star_location'),
    ('fact_sales', 'order_date_key', 'calendar'), ('star_sales', 'order_date_key', 'calendar'),
    ('fact_sales', 'ship_date_key', 'calendar'), ('star_sales', 'ship_date_key', 'calendar'),
    ('fact_sales', 'ship_mode_key', 'dim_names'), ('star_sales', 'ship_mode_key', 'dim_names')
),
existing(target, key, is_current) AS (
    SELECT 'calendar', date_key, true FROM calendar
    UNION ALL SELECT 'dim_names', member_key, is_current FROM dim_names
    UNION ALL SELECT 'dim_customer', customer_key, is_current FROM dim_customer
    UNION ALL SELECT 'dim_product', product_key, is_current FROM dim_product
    UNION ALL SELECT 'dim_city', city_key, is_current FROM dim_city
    UNION ALL SELECT 'star_customer', customer_key, is_current FROM star_customer
    UNION ALL SELECT 'star_product', product_key, is_current FROM star_product
    UNION ALL SELECT 'star_location', location_key, is_current FROM star_location
)
SELECT table_name, key_column, count(key) AS fact_rows, count(key) FILTER (is_current IS NULL) AS dangling_rows,
       count(DISTINCT key) FILTER (is_current IS NULL) AS dangling_keys,
       count(*) FILTER (NOT is_current) AS closed_rows,
       coalesce(sum(revenue) FILTER (is_current IS NULL), 0)::DECIMAL(28, 4) AS dangling_revenue
FROM pointers LEFT JOIN used USING (table_name, key_column) LEFT JOIN existing USING (target, key)
GROUP BY ALL
