WITH described AS (
    SELECT 'customer' AS dimension, customer_id AS business_key, [customer_name, segment] AS attributes, line_id
    FROM lines
    UNION ALL SELECT 'product', product_id, [product_name, category, sub_category], line_id FROM lines
    UNION ALL SELECT 'location', postal_code, [country, region, state, city], line_id FROM lines
    UNION ALL SELECT 'subcategory', sub_category, [category], line_id FROM lines
    UNION ALL SELECT 'order', order_id, [customer_id, ship_mode, postal_code], line_id FROM lines
)
SELECT dimension, business_key, count(DISTINCT attributes) AS variants, count(*) AS line_count,
       max(alike) AS top_variant_lines, max(line_id) AS last_line_id
FROM (SELECT *, count(*) OVER (PARTITION BY dimension, business_key, attributes) AS alike FROM described)
WHERE business_key IS NOT NULL
GROUP BY ALL HAVING variants > 1
