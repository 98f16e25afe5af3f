WITH source AS (
    SELECT DISTINCT product_id, product_name, subcategory_key
    FROM lines JOIN dim_subcategory ON is_current AND subcategory_name = sub_category
),
judged AS (
    SELECT *, is_current AND EXISTS (
        FROM source s
        WHERE s.product_id IS NOT DISTINCT FROM d.product_id
          AND (s.product_name IS DISTINCT FROM d.product_name
               OR s.subcategory_key IS DISTINCT FROM d.subcategory_key)
    ) AS expires
    FROM dim_product d
)
SELECT product_key AS prior_key, product_id, product_name, subcategory_key,
       is_current AND NOT expires AS is_current, effective_from,
       if(expires, '2027-01-01 00:00:00.000', strftime(effective_to, '%Y-%m-%d %H:%M:%S.%g')) AS effective_to
FROM judged
UNION ALL
SELECT NULL, *, true, TIMESTAMP '2027-01-01', '9999-12-31 23:59:59.999'
FROM (FROM source EXCEPT SELECT product_id, product_name, subcategory_key FROM judged WHERE is_current AND NOT expires)
