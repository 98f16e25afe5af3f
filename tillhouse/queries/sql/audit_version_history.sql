WITH versions AS (
    SELECT 'dim_city' AS table_name, city_key AS surrogate_key, [city_name, postal_code] AS member,
           [state_key::TEXT] AS tracked, is_current, effective_from, effective_to FROM dim_city
    UNION ALL SELECT 'dim_subcategory', subcategory_key, [subcategory_name], [category_key::TEXT],
           is_current, effective_from, effective_to FROM dim_subcategory
    UNION ALL SELECT 'dim_product', product_key, [product_id], [product_name, subcategory_key::TEXT],
           is_current, effective_from, effective_to FROM dim_product
    UNION ALL SELECT 'dim_customer', customer_key, [customer_id], [customer_name, segment_key::TEXT],
           is_current, effective_from, effective_to FROM dim_customer
),
judged AS (
    SELECT table_name, surrogate_key,
           effective_from > lag(effective_to) OVER history AS gap,
           effective_from < lag(effective_to) OVER history AS overlap,
           tracked = lag(tracked) OVER history AS unchanged,
           is_current AND sum(is_current::INT) OVER (PARTITION BY table_name, member) > 1 AS several_current,
           lead(surrogate_key) OVER history IS NULL
               AND NOT bool_or(is_current) OVER (PARTITION BY table_name, member) AS no_current
    FROM versions WHERE list_count(member) = len(member)
    WINDOW history AS (PARTITION BY table_name, member ORDER BY effective_from, surrogate_key)
)
SELECT table_name, surrogate_key, problem
FROM judged UNPIVOT (applies FOR problem IN (gap, overlap, unchanged, several_current, no_current))
WHERE applies
UNION ALL
SELECT table_name, surrogate_key, 'null_key' FROM versions WHERE list_count(member) < len(member)
