SELECT line_id, order_id, customer_id, product_id, order_date, ship_date, ship_mode,
       quantity, discount, revenue, profit, cost
FROM lines ORDER BY line_id LIMIT 10
