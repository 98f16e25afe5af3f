SELECT country, state, count(DISTINCT order_id) AS orders, count(*) AS fact_rows,
       sum(revenue)::DECIMAL(28, 4) AS revenue, sum(profit)::DECIMAL(28, 4) AS profit
FROM star_sales JOIN star_location USING (location_key)
WHERE order_date_key BETWEEN 20250101 AND 20250630
  AND customer_key IN (SELECT customer_key FROM star_customer WHERE segment = 'Small Business')
GROUP BY ALL
