WITH sales AS (
    SELECT order_id, customer_id, product_id, city, postal_code, ship_mode,
           customer_key, product_key, city_key, order_date_key, ship_date_key, ship_mode_key,
           sum(COLUMNS(['quantity', 'discount', 'revenue', 'profit', 'cost']))::DECIMAL(18, 4) AS "\0"
    FROM keyed_lines GROUP BY ALL
)
SELECT order_id, customer_key, product_key, city_key, order_date_key, ship_date_key, ship_mode_key,
       quantity, discount, revenue, profit, cost, action
FROM (
    SELECT f.* EXCLUDE (quantity, discount, revenue, profit, cost),
           s.quantity, s.discount, s.revenue, s.profit, s.cost, 'updated' AS action
    FROM named_facts f JOIN sales s
        USING (order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode)
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM named_facts ANTI JOIN sales
        USING (order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM sales ANTI JOIN named_facts
        USING (order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode)
)
