SELECT lookup, missed_value, postal_code, count(*) AS line_count, sum(revenue)::DECIMAL(28, 4) AS revenue
FROM (
    SELECT 'city' AS lookup, city AS missed_value, l.postal_code, revenue
    FROM lines l ANTI JOIN dim_city d ON is_current AND city_name = city AND d.postal_code = l.postal_code
    UNION ALL SELECT 'customer', customer_id, NULL, revenue
    FROM lines ANTI JOIN (FROM dim_customer WHERE is_current) USING (customer_id)
    UNION ALL SELECT 'product', product_id, NULL, revenue
    FROM lines ANTI JOIN (FROM dim_product WHERE is_current) USING (product_id)
    UNION ALL SELECT 'ship_mode', ship_mode, NULL, revenue FROM lines ANTI JOIN current_ship_modes USING (ship_mode)
    UNION ALL SELECT 'order_date', t.order_date, NULL, revenue
    FROM lines l JOIN trimmed t USING (line_id) ANTI JOIN calendar ON day = l.order_date
    UNION ALL SELECT 'ship_date', t.ship_date, NULL, revenue
    FROM lines l JOIN trimmed t USING (line_id) ANTI JOIN calendar ON day = l.ship_date
)
GROUP BY ALL
