SELECT order_id, customer_id, product_id, postal_code, order_date, ship_date, ship_mode,
       c.customer_name, c.segment, p.product_name, p.category, p.sub_category, country, region, state, city,
       sum(quantity)::DECIMAL(18, 4) AS quantity, sum(discount)::DECIMAL(18, 4) AS discount,
       sum(revenue)::DECIMAL(18, 4) AS revenue, sum(profit)::DECIMAL(18, 4) AS profit,
       sum(cost)::DECIMAL(18, 4) AS cost
FROM complete_lines
JOIN last_locations USING (country, region, state, city, postal_code)
JOIN last_customers c USING (customer_id)
JOIN last_products p USING (product_id)
GROUP BY ALL
