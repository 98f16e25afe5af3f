WITH sales AS (
    SELECT o.day AS ordered, s.day AS shipped, revenue
    FROM fact_sales JOIN calendar o ON o.date_key = order_date_key JOIN calendar s ON s.date_key = ship_date_key
)
SELECT day AS full_date, isodow(day) >= 6 AS is_weekend,
       (SELECT coalesce(sum(revenue), 0) FROM sales WHERE ordered = day)::DECIMAL(28, 4) AS ordered_revenue,
       (SELECT coalesce(sum(revenue), 0) FROM sales WHERE shipped = day)::DECIMAL(28, 4) AS shipped_revenue,
       (SELECT coalesce(sum(revenue), 0) FROM sales WHERE ordered BETWEEN day - 6 AND day)::DECIMAL(28, 4)
           AS ordered_revenue_7d,
       (SELECT count(*) FROM sales WHERE ordered <= day AND shipped > day) AS open_rows,
       (SELECT coalesce(sum(revenue), 0) FROM sales WHERE ordered <= day AND shipped > day)::DECIMAL(28, 4)
           AS open_revenue
FROM calendar
