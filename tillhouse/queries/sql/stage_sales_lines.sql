SELECT line_id, order_id, customer_id, product_id, country, region, state, city, postal_code,
       order_date, ship_date, ship_mode, quantity, discount, revenue, profit, cost
FROM lines
