WITH source AS (
    SELECT DISTINCT sub_category AS subcategory_name, member_key AS category_key
    FROM lines JOIN dim_names ON is_current AND dimension = 'category' AND member_name = category
),
judged AS (
    SELECT *, is_current AND EXISTS (
        FROM source s
        WHERE s.subcategory_name IS NOT DISTINCT FROM d.subcategory_name
          AND (s.category_key IS DISTINCT FROM d.category_key)
    ) AS expires
    FROM dim_subcategory d
)
SELECT subcategory_key AS prior_key, subcategory_name, category_key,
       is_current AND NOT expires AS is_current, effective_from,
       if(expires, '2027-01-01 00:00:00.000', strftime(effective_to, '%Y-%m-%d %H:%M:%S.%g')) AS effective_to
FROM judged
UNION ALL
SELECT NULL, *, true, TIMESTAMP '2027-01-01', '9999-12-31 23:59:59.999'
FROM (FROM source EXCEPT SELECT subcategory_name, category_key FROM judged WHERE is_current AND NOT expires)
