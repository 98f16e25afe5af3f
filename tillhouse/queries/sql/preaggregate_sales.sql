SELECT order_id, customer_id, product_id, city AS city_name, postal_code, order_date, ship_date, ship_mode,
       sum(quantity)::DECIMAL(18, 4) AS quantity, sum(discount)::DECIMAL(18, 4) AS discount,
       sum(revenue)::DECIMAL(18, 4) AS revenue, sum(profit)::DECIMAL(18, 4) AS profit,
       sum(cost)::DECIMAL(18, 4) AS cost
FROM lines GROUP BY ALL
