WITH sales AS (
    SELECT order_id, customer_id, product_id, postal_code, order_date_key, ship_date_key, ship_mode,
           c.segment, p.category, state,
           sum(quantity)::DECIMAL(18, 4) AS quantity, sum(discount)::DECIMAL(18, 4) AS discount,
           sum(revenue)::DECIMAL(18, 4) AS revenue, sum(profit)::DECIMAL(18, 4) AS profit,
           sum(cost)::DECIMAL(18, 4) AS cost
    FROM complete_lines
    JOIN last_locations USING (country, region, state, city, postal_code)
    JOIN last_customers c USING (customer_id)
    JOIN last_products p USING (product_id)
    GROUP BY ALL
),
stored AS (
    SELECT order_id, c.customer_id, p.product_id, l.postal_code, order_date_key, ship_date_key,
           member_name AS ship_mode,
           if(new_c.customer_id IS NULL, c.segment, new_c.segment) AS segment,
           if(new_p.product_id IS NULL, p.category, new_p.category) AS category,
           if(new_l.postal_code IS NULL, l.state, new_l.state) AS state,
           quantity, discount, revenue, profit, cost
    FROM star_sales
    LEFT JOIN star_customer c USING (customer_key)
    LEFT JOIN star_product p USING (product_key)
    LEFT JOIN star_location l USING (location_key)
    LEFT JOIN dim_names ON member_key = ship_mode_key
    LEFT JOIN last_customers new_c ON new_c.customer_id = c.customer_id
    LEFT JOIN last_products new_p ON new_p.product_id = p.product_id
    LEFT JOIN last_locations new_l ON new_l.postal_code = l.postal_code
)
SELECT sales.*, 'updated' AS action FROM sales JOIN stored
    USING (order_id, customer_id, product_id, postal_code, order_date_key, ship_date_key, ship_mode)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN sales
    USING (order_id, customer_id, product_id, postal_code, order_date_key, ship_date_key, ship_mode)
UNION ALL
SELECT *, 'inserted' FROM sales ANTI JOIN stored
    USING (order_id, customer_id, product_id, postal_code, order_date_key, ship_date_key, ship_mode)
