WITH versions AS (
    SELECT 'dim_city' AS table_name, city_key AS surrogate_key, city_name AS name, postal_code AS code,
           is_current, effective_from, effective_to FROM dim_city
    UNION ALL SELECT 'dim_subcategory', subcategory_key, subcategory_name, '',
           is_current, effective_from, effective_to FROM dim_subcategory
    UNION ALL SELECT 'dim_product', product_key, product_id, '', is_current, effective_from, effective_to FROM dim_product
    UNION ALL SELECT 'dim_customer', customer_key, customer_id, '', is_current, effective_from, effective_to FROM dim_customer
),
repaired AS (
    SELECT *, lead(effective_from) OVER (member ORDER BY effective_from, surrogate_key) AS next_start,
           if(name || code IS NULL, is_current, next_start IS NULL AND bool_or(is_current) OVER member) AS is_open,
           CASE WHEN name || code IS NULL THEN effective_to
                WHEN is_open THEN TIMESTAMP '9999-12-31 23:59:59.999'
                ELSE coalesce(next_start, effective_to) END AS ends
    FROM versions WINDOW member AS (PARTITION BY table_name, name, code)
)
SELECT table_name, surrogate_key, is_open AS is_current, effective_from,
       strftime(ends, '%Y-%m-%d %H:%M:%S.%g') AS effective_to,
       is_open != repaired.is_current OR ends != repaired.effective_to AS changed
FROM repaired
