WITH cells AS (
    FROM landing_sales UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        order_id, customer_id, product_id, city, postal_code, ship_mode, order_date, ship_date,
        sales, quantity, discount, profit))
),
judged AS (
    SELECT line_id, column_name, raw_value, trim(raw_value, ' ') AS text, l.order_date, l.ship_date,
           column_name IN ('sales', 'quantity', 'discount', 'profit') AS is_number,
           CASE column_name WHEN 'order_date' THEN l.order_date WHEN 'ship_date' THEN l.ship_date END AS day,
           CASE column_name WHEN 'sales' THEN revenue WHEN 'quantity' THEN quantity
                            WHEN 'discount' THEN discount WHEN 'profit' THEN profit END AS amount
    FROM cells JOIN lines l USING (line_id)
)
SELECT line_id, column_name, problem, raw_value
FROM (
    SELECT *, 'missing' AS problem FROM judged WHERE NOT is_number AND coalesce(text, '') = ''
    UNION ALL SELECT *, 'bad_date' FROM judged WHERE column_name LIKE '%date' AND text <> '' AND day IS NULL
    UNION ALL SELECT *, 'outside_calendar' FROM judged WHERE year(day) NOT BETWEEN 2022 AND 2026
    UNION ALL SELECT *, 'ships_before_order' FROM judged WHERE column_name = 'ship_date' AND ship_date < order_date
    UNION ALL SELECT *, 'bad_number' FROM judged WHERE is_number AND text IS NOT NULL AND amount IS NULL
)
