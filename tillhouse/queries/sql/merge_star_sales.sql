WITH sales AS (
    SELECT [order_id, customer_id, product_id, country, region, state, city, postal_code, ship_mode] AS ids,
           order_id, customer_key, product_key, location_key, order_date_key, ship_date_key, ship_mode_key,
           sum(COLUMNS(['quantity', 'discount', 'revenue', 'profit', 'cost']))::DECIMAL(18, 4) AS "\0"
    FROM complete_lines
    JOIN (SELECT customer_id, max(customer_key) AS customer_key FROM star_customer GROUP BY ALL)
        USING (customer_id)
    JOIN (SELECT product_id, max(product_key) AS product_key FROM star_product GROUP BY ALL)
        USING (product_id)
    JOIN (SELECT country, region, state, city, postal_code, max(location_key) AS location_key
          FROM star_location GROUP BY ALL) USING (country, region, state, city, postal_code)
    JOIN current_ship_modes USING (ship_mode)
    GROUP BY ALL
),
stored AS (
    SELECT [order_id, customer_id, product_id, country, region, state, city, postal_code, member_name] AS ids, f.*
    FROM star_sales f
    LEFT JOIN star_customer USING (customer_key)
    LEFT JOIN star_product USING (product_key)
    LEFT JOIN star_location USING (location_key)
    LEFT JOIN dim_names ON member_key = ship_mode_key
)
SELECT order_id, customer_key, product_key, location_key, order_date_key, ship_date_key, ship_mode_key,
       quantity, discount, revenue, profit, cost, action
FROM (
    SELECT f.* EXCLUDE (quantity, discount, revenue, profit, cost),
           s.quantity, s.discount, s.revenue, s.profit, s.cost, 'updated' AS action
    FROM stored f JOIN sales s USING (ids, order_date_key, ship_date_key)
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM stored ANTI JOIN sales USING (ids, order_date_key, ship_date_key)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM sales ANTI JOIN stored USING (ids, order_date_key, ship_date_key)
)
