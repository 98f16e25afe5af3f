WITH checked AS (
    SELECT line_id, t.loaded_at,
           (t.order_date IS NOT NULL AND l.order_date IS NULL) OR (t.ship_date IS NOT NULL AND l.ship_date IS NULL)
           OR (t.sales IS NOT NULL AND l.revenue IS NULL) OR (t.quantity IS NOT NULL AND l.quantity IS NULL)
           OR (t.discount IS NOT NULL AND l.discount IS NULL) OR (t.profit IS NOT NULL AND l.profit IS NULL) AS bad
    FROM trimmed t JOIN lines l USING (line_id)
),
run AS (
    SELECT loaded_at, if(bool_or(bad), 'failed', 'success') AS status, count(*) AS line_count,
           count(*) FILTER (bad) AS bad_lines, min(line_id) FILTER (bad) AS first_bad_line
    FROM checked WHERE loaded_at <= ALL (SELECT loaded_at FROM checked WHERE bad) GROUP BY loaded_at
)
SELECT *,
       (SELECT count(DISTINCT customer_id) FROM lines WHERE lines.loaded_at <= run.loaded_at) AS customers,
       (SELECT count(DISTINCT product_id) FROM lines WHERE lines.loaded_at <= run.loaded_at) AS products
FROM run
UNION ALL BY NAME
SELECT DISTINCT loaded_at, 'pending' AS status FROM checked ANTI JOIN run USING (loaded_at)
