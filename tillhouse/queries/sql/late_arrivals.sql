SELECT loaded_at, date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
       count(*) FILTER (lag > 28) AS late_lines, count(DISTINCT order_id) AS orders, max(lag)::INT AS max_lag_days,
       coalesce(sum(revenue) FILTER (lag > 28), 0)::DECIMAL(28, 4) AS late_revenue
FROM (SELECT *, loaded_at::DATE - order_date AS lag FROM lines JOIN calendar ON day = order_date)
GROUP BY ALL
