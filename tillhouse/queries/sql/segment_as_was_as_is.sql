WITH versions AS (
    SELECT customer_key, customer_id, d.is_current, member_name AS segment
    FROM dim_customer d LEFT JOIN dim_names ON member_key = segment_key WHERE customer_id IS NOT NULL
),
today AS (
    SELECT DISTINCT ON (customer_id) customer_id, segment AS segment_now
    FROM versions WHERE is_current ORDER BY customer_key DESC
)
SELECT year(day)::INT AS order_year, segment AS segment_then, segment_now, count(*) AS fact_rows,
       count(DISTINCT customer_id) AS customers, sum(revenue)::DECIMAL(28, 4) AS revenue
FROM fact_sales JOIN calendar ON date_key = order_date_key
JOIN versions USING (customer_key) LEFT JOIN today USING (customer_id)
GROUP BY ALL
