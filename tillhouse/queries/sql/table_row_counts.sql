SELECT 'landing_sales' AS table_name, count(*) AS row_count, NULL::BIGINT AS current_rows FROM landing_sales
UNION ALL SELECT 'fact_sales', count(*), NULL FROM fact_sales
UNION ALL SELECT 'star_sales', count(*), NULL FROM star_sales
UNION ALL SELECT 'dim_names', count(*), count(*) FILTER (is_current) FROM dim_names
UNION ALL SELECT 'dim_city', count(*), count(*) FILTER (is_current) FROM dim_city
UNION ALL SELECT 'dim_subcategory', count(*), count(*) FILTER (is_current) FROM dim_subcategory
UNION ALL SELECT 'dim_product', count(*), count(*) FILTER (is_current) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*), count(*) FILTER (is_current) FROM dim_customer
UNION ALL SELECT 'star_customer', count(*), count(*) FILTER (is_current) FROM star_customer
UNION ALL SELECT 'star_product', count(*), count(*) FILTER (is_current) FROM star_product
UNION ALL SELECT 'star_location', count(*), count(*) FILTER (is_current) FROM star_location
