-- A member is known from the first delivery that can load it, or from the start if it is current.
WITH subcategories AS (
    SELECT sub_category, min(since) AS since FROM (
        SELECT sub_category, loaded_at AS since FROM lines WHERE category IS NOT NULL
        UNION SELECT subcategory_name, TIMESTAMP '-infinity' FROM dim_subcategory WHERE is_current
    ) GROUP BY ALL
),
products AS (
    SELECT product_id, min(since) AS since FROM (
        SELECT product_id, loaded_at AS since FROM lines JOIN subcategories s USING (sub_category)
        WHERE s.since <= loaded_at
        UNION SELECT product_id, TIMESTAMP '-infinity' FROM dim_product WHERE is_current
    ) GROUP BY ALL
),
customers AS (
    SELECT customer_id, min(since) AS since FROM (
        SELECT customer_id, loaded_at AS since FROM lines WHERE segment IS NOT NULL
        UNION SELECT customer_id, TIMESTAMP '-infinity' FROM dim_customer WHERE is_current
    ) GROUP BY ALL
),
cities AS (
    SELECT city, postal_code, min(since) AS since FROM (
        SELECT city, postal_code, loaded_at AS since FROM lines WHERE state IS NOT NULL
        UNION SELECT city_name, postal_code, TIMESTAMP '-infinity' FROM dim_city WHERE is_current
    ) GROUP BY ALL
),
last_loaded AS (
    SELECT l.* FROM complete_lines l
    JOIN customers USING (customer_id) JOIN products USING (product_id) JOIN cities USING (city, postal_code)
    WHERE loaded_at >= greatest(customers.since, products.since, cities.since)
    QUALIFY loaded_at = max(loaded_at) OVER (
        PARTITION BY order_id, customer_id, product_id, city, postal_code, order_date, ship_date, ship_mode)
),
sales AS (
    SELECT order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode,
           sum(quantity)::DECIMAL(18, 4) AS quantity, sum(discount)::DECIMAL(18, 4) AS discount,
           sum(revenue)::DECIMAL(18, 4) AS revenue, sum(profit)::DECIMAL(18, 4) AS profit,
           sum(cost)::DECIMAL(18, 4) AS cost
    FROM last_loaded GROUP BY ALL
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
