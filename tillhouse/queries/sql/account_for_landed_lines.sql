WITH judged AS (
    SELECT loaded_at, revenue, CASE
        WHEN order_id || customer_id || product_id || city || postal_code || ship_mode
             || order_date || ship_date IS NULL THEN 'incomplete'
        WHEN line_id NOT IN (SELECT line_id FROM complete_lines) THEN 'outside_calendar'
        WHEN NOT EXISTS (FROM dim_customer d WHERE is_current AND d.customer_id = l.customer_id)
            THEN 'unknown_customer'
        WHEN NOT EXISTS (FROM dim_product d WHERE is_current AND d.product_id = l.product_id)
            THEN 'unknown_product'
        WHEN NOT EXISTS (FROM dim_city d
                         WHERE is_current AND city_name = city AND d.postal_code = l.postal_code)
            THEN 'unknown_city'
        WHEN line_id NOT IN (SELECT line_id FROM keyed_lines) THEN 'unknown_ship_mode'
        ELSE 'loaded'
    END AS outcome
    FROM lines l
)
SELECT loaded_at, outcome, count(*) AS line_count,
       coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue
FROM judged GROUP BY ALL
