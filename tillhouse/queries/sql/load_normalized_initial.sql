SELECT order_id, customer_id, product_id, city, postal_code, order_date, ship_date, ship_mode,
       quantity, discount, revenue, profit, cost
FROM first_load_sales
