WITH runs AS (
    SELECT DISTINCT loaded_at, if(loaded_at < '2026-07-01', 1, 2) AS run FROM lines
),
brought AS (FROM lines JOIN runs USING (loaded_at)),
-- Each member with the runs since which it is current.
subcategories AS (
    SELECT subcategory_name AS sub_category, 0 AS since FROM dim_subcategory WHERE is_current
    UNION SELECT sub_category, run FROM brought WHERE category IS NOT NULL
),
products AS (
    SELECT product_id, 0 AS since FROM dim_product WHERE is_current
    UNION SELECT product_id, run FROM brought JOIN subcategories USING (sub_category) WHERE since <= run
),
customers AS (
    SELECT customer_id, 0 AS since FROM dim_customer WHERE is_current
    UNION SELECT customer_id, run FROM brought WHERE segment IS NOT NULL
),
cities AS (
    SELECT city_name AS city, postal_code, 0 AS since FROM dim_city WHERE is_current
    UNION SELECT city, postal_code, run FROM brought WHERE state IS NOT NULL
),
delivered AS (
    SELECT order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode,
           sum(COLUMNS(['quantity', 'discount', 'revenue', 'profit', 'cost']))::DECIMAL(18, 4) AS "\0",
           loaded_at, run AS last_run
    FROM complete_lines JOIN runs USING (loaded_at) GROUP BY ALL
),
sales AS (
    SELECT DISTINCT ON (order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode)
           order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode,
           quantity, discount, revenue, profit, cost, last_run
    FROM delivered
    JOIN products USING (product_id) JOIN customers USING (customer_id) JOIN cities USING (city, postal_code)
    WHERE greatest(products.since, customers.since, cities.since) <= last_run
    ORDER BY loaded_at DESC
)
SELECT sales.* FROM sales LEFT JOIN named_facts
    USING (order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode)
UNION ALL
SELECT order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode,
       quantity, discount, revenue, profit, cost, NULL
FROM named_facts ANTI JOIN sales
    USING (order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode)
