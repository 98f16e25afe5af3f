WITH source AS (
    SELECT DISTINCT product_id, product_name, subcategory_key
    FROM lines JOIN dim_subcategory ON subcategory_name = sub_category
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
SELECT 'expired' AS action, product_key AS prior_key, product_id, product_name, subcategory_key
FROM judged WHERE expires
UNION ALL
SELECT 'inserted', NULL, *
FROM (FROM source EXCEPT SELECT product_id, product_name, subcategory_key FROM judged WHERE is_current AND NOT expires)
