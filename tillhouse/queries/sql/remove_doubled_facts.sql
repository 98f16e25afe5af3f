WITH facts AS (
    SELECT *, order_id || customer_id || product_id || city || postal_code || ship_mode IS NOT NULL AS is_complete
    FROM named_facts
)
SELECT order_id, customer_key, product_key, city_key, order_date_key, ship_date_key, ship_mode_key,
       quantity, discount, revenue, profit, cost, if(is_complete, count(*) OVER sale - 1, 0) AS removed_copies
FROM facts
WINDOW sale AS (PARTITION BY order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode,
                             quantity, discount, revenue, profit, cost)
QUALIFY NOT is_complete OR row_number() OVER (sale ORDER BY customer_key, product_key, city_key, ship_mode_key) = 1
