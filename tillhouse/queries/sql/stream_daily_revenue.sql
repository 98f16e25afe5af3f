WITH segments AS (
    SELECT DISTINCT ON (customer_id) customer_id, segment FROM star_customer ORDER BY customer_key DESC
)
SELECT order_date, segments.segment, count(*) FILTER (NOT late) AS line_count, count(*) FILTER (late) AS late_lines,
       coalesce(sum(revenue) FILTER (NOT late), 0)::DECIMAL(28, 4) AS revenue,
       coalesce(sum(profit) FILTER (NOT late), 0)::DECIMAL(28, 4) AS profit
FROM (SELECT *, loaded_at::DATE - order_date > 60 AS late FROM lines JOIN calendar ON day = order_date)
LEFT JOIN segments USING (customer_id)
GROUP BY ALL
