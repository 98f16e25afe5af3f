WITH fanned AS (
    SELECT revenue,
           (SELECT count(*) FROM dim_customer d WHERE d.customer_id = s.customer_id)
           * (SELECT count(*) FROM dim_product d WHERE d.product_id = s.product_id)
           * (SELECT count(*) FROM dim_city d WHERE city_name = s.city AND d.postal_code = s.postal_code)
           * (SELECT count(*) FROM dim_names WHERE dimension = 'ship_mode' AND member_name = s.ship_mode) AS fan_out
    FROM complete_sales s
)
SELECT fan_out, count(*) AS source_groups, count(*) * fan_out AS joined_rows,
       coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue,
       (coalesce(sum(revenue), 0) * fan_out)::DECIMAL(28, 4) AS joined_revenue
FROM fanned GROUP BY fan_out
