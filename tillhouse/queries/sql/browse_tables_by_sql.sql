SELECT 'landing_sales' AS table_name, * FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM landing_sales) ON * INTO NAME column_name VALUE filled_rows)
UNION ALL
SELECT 'dim_names' AS table_name, * FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_names) ON * INTO NAME column_name VALUE filled_rows)
UNION ALL
SELECT 'dim_city' AS table_name, * FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_city) ON * INTO NAME column_name VALUE filled_rows)
UNION ALL
SELECT 'dim_subcategory' AS table_name, * FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_subcategory) ON * INTO NAME column_name VALUE filled_rows)
UNION ALL
SELECT 'dim_product' AS table_name, * FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_product) ON * INTO NAME column_name VALUE filled_rows)
UNION ALL
SELECT 'dim_customer' AS table_name, * FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM dim_customer) ON * INTO NAME column_name VALUE filled_rows)
UNION ALL
SELECT 'fact_sales' AS table_name, * FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM fact_sales) ON * INTO NAME column_name VALUE filled_rows)
UNION ALL
SELECT 'star_customer' AS table_name, * FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM star_customer) ON * INTO NAME column_name VALUE filled_rows)
UNION ALL
SELECT 'star_product' AS table_name, * FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM star_product) ON * INTO NAME column_name VALUE filled_rows)
UNION ALL
SELECT 'star_location' AS table_name, * FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM star_location) ON * INTO NAME column_name VALUE filled_rows)
UNION ALL
SELECT 'star_sales' AS table_name, * FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM star_sales) ON * INTO NAME column_name VALUE filled_rows)
