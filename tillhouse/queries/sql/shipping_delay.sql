WITH delays AS (
    SELECT member_name AS ship_mode, year(o.day)::INT AS order_year, quarter(o.day)::INT AS order_quarter,
           count(*) AS fact_rows, count(*) FILTER (s.day < o.day) AS negative_rows,
           list_sort(list((s.day - o.day)::INT) FILTER (s.day >= o.day)) AS days
    FROM star_sales JOIN dim_names ON member_key = ship_mode_key
    JOIN calendar o ON o.date_key = order_date_key JOIN calendar s ON s.date_key = ship_date_key
    GROUP BY ALL
)
SELECT * EXCLUDE (days), list_avg(days) AS mean_days, days[(len(days) + 1) // 2] AS median_days,
       days[(95 * len(days) + 99) // 100] AS p95_days, days[-1] AS max_days
FROM delays
