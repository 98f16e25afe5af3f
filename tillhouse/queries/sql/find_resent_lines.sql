SELECT first_line_id, last_line_id, order_id, product_id, copies, deliveries
FROM (
    SELECT * EXCLUDE (line_id, loaded_at), min(line_id) AS first_line_id, max(line_id) AS last_line_id,
           count(*) AS copies, count(DISTINCT loaded_at) AS deliveries
    FROM trimmed GROUP BY ALL
)
WHERE copies > 1
