-- Steps that many statements start from. DuckDB evaluates only those that a statement uses.
WITH
trimmed AS (
    SELECT line_id, loaded_at, trim(COLUMNS(* EXCLUDE (line_id, loaded_at)), ' ') AS "\0"
    FROM landing_sales
),
typed AS (
    SELECT * EXCLUDE (order_date, ship_date, sales, quantity, discount, profit),
           CASE WHEN regexp_full_match(COLUMNS('^(?:order|ship)_date$'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 AND COLUMNS('^(?:order|ship)_date$') NOT LIKE '%/0000'
                THEN try_strptime(COLUMNS('^(?:order|ship)_date$'), '%m/%d/%Y')::DATE END AS "\0",
           CASE WHEN regexp_full_match(COLUMNS('^(?:sales|quantity|discount|profit)$'), '-?[0-9]{1,9}([.][0-9]{1,4})?')
                THEN COLUMNS('^(?:sales|quantity|discount|profit)$')::DECIMAL(18, 4) END AS "\0"
    FROM trimmed
),
lines AS (
    SELECT * EXCLUDE (sales), sales AS revenue, (sales - profit)::DECIMAL(18, 4) AS cost FROM typed
),
calendar AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS day
    FROM generate_series(DATE '2022-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(day)
),
landed_names AS (
    SELECT 'country' AS dimension, country AS member_name FROM lines
    UNION SELECT 'region', region FROM lines WHERE region IS NOT NULL
    UNION SELECT 'state', state FROM lines WHERE state IS NOT NULL
    UNION SELECT 'category', category FROM lines
    UNION SELECT 'segment', segment FROM lines
    UNION SELECT 'ship_mode', ship_mode FROM lines
),
new_names AS (
    FROM landed_names EXCEPT SELECT dimension, member_name FROM dim_names WHERE is_current
),
last_customers AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_name, segment, line_id
    FROM lines WHERE customer_id IS NOT NULL ORDER BY line_id DESC
),
last_products AS (
    SELECT DISTINCT ON (product_id) product_id, product_name, category, sub_category, line_id
    FROM lines WHERE product_id IS NOT NULL ORDER BY line_id DESC
),
last_locations AS (
    SELECT DISTINCT ON (postal_code) country, region, state, city, postal_code
    FROM lines WHERE postal_code IS NOT NULL ORDER BY line_id DESC
),
-- Lines that name everything a fact needs, on days of the calendar.
complete_lines AS (
    SELECT lines.*, ordered.date_key AS order_date_key, shipped.date_key AS ship_date_key
    FROM lines
    JOIN calendar ordered ON ordered.day = order_date
    JOIN calendar shipped ON shipped.day = ship_date
    WHERE order_id || customer_id || product_id || city || postal_code || ship_mode IS NOT NULL
),
complete_sales AS (
    SELECT order_id, customer_id, product_id, city, postal_code, order_date, ship_date, ship_mode,
           order_date_key, ship_date_key,
           sum(COLUMNS(['quantity', 'discount', 'revenue', 'profit', 'cost']))::DECIMAL(18, 4) AS "\0"
    FROM complete_lines GROUP BY ALL
),
first_load_sales AS (
    FROM complete_sales
    SEMI JOIN (FROM lines WHERE state IS NOT NULL) USING (city, postal_code)
    WHERE customer_id IN (SELECT customer_id FROM lines WHERE segment IS NOT NULL)
      AND product_id IN (SELECT product_id FROM lines
                         WHERE sub_category IN (SELECT sub_category FROM lines WHERE category IS NOT NULL))
),
current_ship_modes AS (
    SELECT member_name AS ship_mode, max(member_key) AS ship_mode_key
    FROM dim_names WHERE is_current AND dimension = 'ship_mode' GROUP BY ALL
),
-- Complete lines with the keys of the normalized dimensions as they stand.
keyed_lines AS (
    FROM complete_lines
    JOIN (SELECT customer_id, max(customer_key) AS customer_key
          FROM dim_customer WHERE is_current GROUP BY ALL) USING (customer_id)
    JOIN (SELECT product_id, max(product_key) AS product_key
          FROM dim_product WHERE is_current GROUP BY ALL) USING (product_id)
    JOIN (SELECT city_name AS city, postal_code, max(city_key) AS city_key
          FROM dim_city WHERE is_current GROUP BY ALL) USING (city, postal_code)
    JOIN current_ship_modes USING (ship_mode)
),
-- The stored normalized facts with the business keys that they point to.
named_facts AS (
    SELECT f.*, customer_id, product_id, city_name AS city, postal_code, member_name AS ship_mode
    FROM fact_sales f
    LEFT JOIN dim_customer USING (customer_key)
    LEFT JOIN dim_product USING (product_key)
    LEFT JOIN dim_city USING (city_key)
    LEFT JOIN dim_names ON member_key = ship_mode_key
)
