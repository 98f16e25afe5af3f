WITH stored AS (
    SELECT DISTINCT ON (customer_id) customer_id, customer_key, customer_name AS old_name, member_name AS old_segment
    FROM dim_customer d LEFT JOIN dim_names ON member_key = segment_key
    WHERE d.is_current AND customer_id IS NOT NULL ORDER BY customer_key DESC
)
SELECT customer_id,
       CASE WHEN customer_key IS NULL THEN 'new'
            WHEN line_id IS NULL THEN 'absent'
            WHEN old_name IS DISTINCT FROM customer_name AND old_segment IS DISTINCT FROM segment THEN 'both'
            WHEN old_name IS DISTINCT FROM customer_name THEN 'name'
            WHEN old_segment IS DISTINCT FROM segment THEN 'segment' END AS change,
       customer_key, old_name, old_segment, customer_name AS new_name, segment AS new_segment
FROM stored FULL JOIN last_customers USING (customer_id)
WHERE change IS NOT NULL
