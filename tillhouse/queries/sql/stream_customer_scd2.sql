WITH segments AS (
    SELECT member_name AS segment, max(member_key) AS segment_key
    FROM dim_names WHERE is_current AND dimension = 'segment' GROUP BY ALL
),
states AS (
    (SELECT DISTINCT ON (customer_id, loaded_at) customer_id, loaded_at, customer_name, segment_key
     FROM lines JOIN segments USING (segment) WHERE customer_id IS NOT NULL ORDER BY line_id DESC)
    UNION ALL
    (SELECT DISTINCT ON (customer_id) customer_id, NULL, customer_name, segment_key
     FROM dim_customer WHERE is_current ORDER BY customer_key DESC)
),
changes AS (
    FROM states
    QUALIFY (customer_name, segment_key) IS DISTINCT FROM
            lag((customer_name, segment_key)) OVER (PARTITION BY customer_id ORDER BY loaded_at NULLS FIRST)
)
SELECT customer_id, customer_name, segment_key, lead(loaded_at) OVER history IS NULL AS is_current,
       loaded_at AS effective_from,
       coalesce(strftime(lead(loaded_at) OVER history, '%Y-%m-%d %H:%M:%S.%g'),
                '9999-12-31 23:59:59.999') AS effective_to
FROM changes WHERE loaded_at IS NOT NULL WINDOW history AS (PARTITION BY customer_id ORDER BY loaded_at)
