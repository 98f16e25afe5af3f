WITH source AS (
    SELECT DISTINCT customer_id, customer_name, member_key AS segment_key
    FROM lines JOIN dim_names ON is_current AND dimension = 'segment' AND member_name = segment
),
judged AS (
    SELECT *, is_current AND EXISTS (
        FROM source s
        WHERE s.customer_id IS NOT DISTINCT FROM d.customer_id
          AND (s.customer_name IS DISTINCT FROM d.customer_name
               OR s.segment_key IS DISTINCT FROM d.segment_key)
    ) AS expires
    FROM dim_customer d
)
SELECT customer_key AS prior_key, customer_id, customer_name, segment_key,
       is_current AND NOT expires AS is_current, effective_from,
       if(expires, '2027-01-01 00:00:00.000', strftime(effective_to, '%Y-%m-%d %H:%M:%S.%g')) AS effective_to
FROM judged
UNION ALL
SELECT NULL, *, true, TIMESTAMP '2027-01-01', '9999-12-31 23:59:59.999'
FROM (FROM source EXCEPT SELECT customer_id, customer_name, segment_key FROM judged WHERE is_current AND NOT expires)
