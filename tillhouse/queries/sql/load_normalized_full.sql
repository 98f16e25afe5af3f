WITH known_subcategories AS (
    SELECT subcategory_name FROM dim_subcategory WHERE is_current
    UNION SELECT sub_category FROM lines WHERE category IS NOT NULL
),
known_cities AS (
    SELECT city_name AS city, postal_code FROM dim_city WHERE is_current
    UNION SELECT city, postal_code FROM lines WHERE state IS NOT NULL
),
sales AS (
    SELECT order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode,
           quantity, discount, revenue, profit, cost
    FROM complete_sales SEMI JOIN known_cities USING (city, postal_code)
    WHERE customer_id IN (SELECT customer_id FROM dim_customer WHERE is_current
                          UNION SELECT customer_id FROM lines WHERE segment IS NOT NULL)
      AND product_id IN (SELECT product_id FROM dim_product WHERE is_current
                         UNION SELECT product_id FROM lines WHERE sub_category IN (FROM known_subcategories))
),
stored AS (
    SELECT order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode,
           quantity, discount, revenue, profit, cost
    FROM named_facts
)
SELECT sales.*, 'updated' AS action FROM sales JOIN stored
    USING (order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN sales
    USING (order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode)
UNION ALL
SELECT *, 'inserted' FROM sales ANTI JOIN stored
    USING (order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode)
