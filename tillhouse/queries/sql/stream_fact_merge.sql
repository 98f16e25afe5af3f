SELECT order_id, customer_key, product_key, city_key, order_date_key, ship_date_key, ship_mode_key, loaded_at,
       sum(quantity)::DECIMAL(18, 4) AS quantity, sum(discount)::DECIMAL(18, 4) AS discount,
       sum(revenue)::DECIMAL(18, 4) AS revenue, sum(profit)::DECIMAL(18, 4) AS profit,
       sum(cost)::DECIMAL(18, 4) AS cost
FROM (
    FROM keyed_lines
    QUALIFY loaded_at = max(loaded_at) OVER (
        PARTITION BY order_id, customer_key, product_key, city_key, order_date_key, ship_date_key, ship_mode_key)
)
GROUP BY ALL
