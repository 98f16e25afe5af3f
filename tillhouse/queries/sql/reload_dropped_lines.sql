WITH judged AS (
    SELECT *,
           CASE WHEN order_id IS NULL THEN 'order_id'
                WHEN (order_date IN (SELECT day FROM calendar) AND ship_date IN (SELECT day FROM calendar))
                     IS NOT TRUE THEN 'date' END AS flaw,
           customer_id IN (SELECT customer_id FROM dim_customer WHERE is_current) AS had_customer,
           product_id IN (SELECT product_id FROM dim_product WHERE is_current) AS had_product,
           EXISTS (FROM dim_city c WHERE is_current AND city_name = l.city AND c.postal_code = l.postal_code) AS had_city,
           ship_mode IN (SELECT ship_mode FROM current_ship_modes) AS had_ship_mode,
           customer_id IN (SELECT customer_id FROM lines WHERE segment IS NOT NULL) AS got_customer,
           product_id IN (SELECT product_id FROM lines WHERE sub_category IN (
               SELECT subcategory_name FROM dim_subcategory WHERE is_current
               UNION SELECT sub_category FROM lines WHERE category IS NOT NULL)) AS got_product,
           EXISTS (FROM lines o WHERE o.state IS NOT NULL AND o.city = l.city AND o.postal_code = l.postal_code) AS got_city,
           max(loaded_at) OVER (
               PARTITION BY order_id, customer_id, product_id, city, postal_code, order_date, ship_date, ship_mode
           ) AS latest
    FROM lines l
)
SELECT line_id,
       coalesce(flaw, CASE WHEN had_customer IS NOT TRUE THEN 'customer'
                           WHEN had_product IS NOT TRUE THEN 'product'
                           WHEN NOT had_city THEN 'city'
                           WHEN had_ship_mode IS NOT TRUE THEN 'ship_mode' END) AS first_reason,
       coalesce(flaw, CASE WHEN (had_customer OR got_customer) IS NOT TRUE THEN 'customer'
                           WHEN (had_product OR got_product) IS NOT TRUE THEN 'product'
                           WHEN NOT (had_city OR got_city) THEN 'city'
                           WHEN ship_mode IS NULL THEN 'ship_mode' END) AS final_reason,
       (sum(CASE WHEN final_reason IS NULL AND loaded_at = latest THEN revenue END) OVER (
           PARTITION BY order_id, customer_id, product_id, city, postal_code, order_date, ship_date, ship_mode
       ))::DECIMAL(18, 4) AS fact_revenue
FROM judged
WHERE first_reason IS NOT NULL
