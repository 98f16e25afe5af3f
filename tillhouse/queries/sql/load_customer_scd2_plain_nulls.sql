WITH source AS (
    SELECT DISTINCT customer_id, customer_name, member_key AS segment_key
    FROM lines JOIN dim_names ON is_current AND dimension = 'segment' AND member_name = segment
),
judged AS (
    SELECT *, EXISTS (
        FROM source s
        WHERE s.customer_id = d.customer_id
          AND (s.customer_name <> d.customer_name OR s.segment_key <> d.segment_key)
    ) AS expires
    FROM dim_customer d WHERE is_current
)
SELECT 'expired' AS action, customer_key AS prior_key, customer_id, customer_name, segment_key
FROM judged WHERE expires
UNION ALL
SELECT 'inserted', NULL, *
FROM source ANTI JOIN (FROM judged WHERE NOT expires) USING (customer_id, customer_name, segment_key)
