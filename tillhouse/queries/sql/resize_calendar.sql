WITH wide AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS date_key, day::DATE AS day
    FROM generate_series(DATE '2021-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day)
),
sales AS (
    SELECT order_id, customer_id, product_id, city, postal_code, ship_mode,
           ordered.date_key AS order_date_key, shipped.date_key AS ship_date_key, sum(revenue) AS landed, true AS is_sale
    FROM lines
    JOIN wide ordered ON ordered.day = order_date
    JOIN wide shipped ON shipped.day = ship_date
    SEMI JOIN (FROM dim_customer WHERE is_current) USING (customer_id)
    SEMI JOIN (FROM dim_product WHERE is_current) USING (product_id)
    SEMI JOIN (SELECT city_name AS city, postal_code FROM dim_city WHERE is_current) USING (city, postal_code)
    SEMI JOIN current_ship_modes USING (ship_mode)
    WHERE order_id IS NOT NULL
    GROUP BY ALL
),
facts AS (
    SELECT ordered.day AS order_date, shipped.day AS ship_date, if(is_sale, landed, revenue) AS revenue
    FROM (FROM named_facts FULL JOIN sales
          USING (order_id, customer_id, product_id, city, postal_code, order_date_key, ship_date_key, ship_mode))
    LEFT JOIN wide ordered ON ordered.date_key = order_date_key
    LEFT JOIN wide shipped ON shipped.date_key = ship_date_key
),
-- Narrowing happens only if it changes no fact's dates.
stranded AS (
    FROM facts WHERE year(order_date) NOT BETWEEN 2022 AND 2026 OR year(ship_date) NOT BETWEEN 2022 AND 2026
)
SELECT order_date, ship_date, count(*) AS fact_rows, sum(revenue)::DECIMAL(28, 4) AS revenue,
       if(EXISTS (FROM stranded), (SELECT count(*) FROM wide), (SELECT count(*) FROM calendar)) AS calendar_days
FROM facts GROUP BY order_date, ship_date
