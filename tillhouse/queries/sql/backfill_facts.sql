WITH dated AS (
    SELECT * EXCLUDE (customer_name, segment), min(loaded_at) OVER sale AS first_loaded_at,
           max(loaded_at) OVER sale AS last_loaded_at, count(DISTINCT loaded_at) OVER sale AS deliveries
    FROM complete_lines
    WINDOW sale AS (PARTITION BY order_id, customer_id, product_id, city, postal_code, order_date, ship_date, ship_mode)
),
states AS (
    SELECT DISTINCT ON (customer_id, loaded_at) customer_id, loaded_at AS first_loaded_at, customer_name, segment
    FROM lines ORDER BY line_id DESC
)
SELECT order_id, customer_id, product_id, city, postal_code, order_date, ship_date, ship_mode,
       first_loaded_at, last_loaded_at, deliveries, customer_name, segment,
       sum(quantity)::DECIMAL(18, 4) AS quantity, sum(discount)::DECIMAL(18, 4) AS discount,
       sum(revenue)::DECIMAL(18, 4) AS revenue, sum(profit)::DECIMAL(18, 4) AS profit,
       sum(cost)::DECIMAL(18, 4) AS cost
FROM dated JOIN states USING (customer_id, first_loaded_at)
WHERE loaded_at = last_loaded_at GROUP BY ALL
