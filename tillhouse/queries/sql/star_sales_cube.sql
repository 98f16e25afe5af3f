SELECT grouping(order_year, segment, category, region)::INT AS rollup_level, order_year, segment, category, region,
       count(*) AS fact_rows, count(DISTINCT order_id) AS orders, sum(quantity)::DECIMAL(28, 4) AS quantity,
       sum(revenue)::DECIMAL(28, 4) AS revenue, sum(profit)::DECIMAL(28, 4) AS profit,
       sum(cost)::DECIMAL(28, 4) AS cost
FROM star_sales
JOIN star_customer USING (customer_key)
JOIN star_product USING (product_key)
JOIN star_location USING (location_key)
JOIN (SELECT date_key AS order_date_key, year(day)::INT AS order_year FROM calendar) USING (order_date_key)
GROUP BY CUBE (order_year, segment, category, region) HAVING count(*) > 0
