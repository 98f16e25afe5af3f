-- Keys are text here, so that a new row can be known by its values.
WITH names AS (
    SELECT dimension, member_name, member_key::TEXT AS parent FROM dim_names WHERE is_current
    UNION ALL SELECT *, 'new ' || member_name FROM new_names
),
stored AS (
    SELECT 'city' AS table_name, [city_name, postal_code] AS member, [state_key::TEXT] AS tracked,
           is_current, city_key AS own_key FROM dim_city
    UNION ALL SELECT 'subcategory', [subcategory_name], [category_key::TEXT], is_current, subcategory_key
        FROM dim_subcategory
    UNION ALL SELECT 'product', [product_id], [product_name, subcategory_key::TEXT], is_current, product_key
        FROM dim_product
    UNION ALL SELECT 'customer', [customer_id], [customer_name, segment_key::TEXT], is_current, customer_key
        FROM dim_customer
),
upper_source AS (
    SELECT 'city' AS table_name, [city, postal_code] AS member, [parent] AS tracked
        FROM lines JOIN names ON dimension = 'state' AND member_name = state
    UNION SELECT 'subcategory', [sub_category], [parent]
        FROM lines JOIN names ON dimension = 'category' AND member_name = category
    UNION SELECT 'customer', [customer_id], [customer_name, parent]
        FROM lines JOIN names ON dimension = 'segment' AND member_name = segment
),
standing_subcategories AS (
    FROM stored d WHERE table_name = 'subcategory' AND is_current AND NOT EXISTS (
        FROM upper_source s WHERE s.table_name = d.table_name AND s.member = d.member AND s.tracked <> d.tracked)
),
subcategories AS (
    SELECT member[1] AS sub_category, own_key::TEXT AS parent FROM standing_subcategories
    UNION ALL SELECT member[1], to_json([member, tracked])::TEXT
    FROM (SELECT member, tracked FROM upper_source WHERE table_name = 'subcategory'
          EXCEPT SELECT member, tracked FROM standing_subcategories)
),
source AS (
    FROM upper_source
    UNION SELECT 'product', [product_id], [product_name, parent] FROM lines JOIN subcategories USING (sub_category)
),
judged AS (
    SELECT *, is_current AND EXISTS (
        FROM source s WHERE s.table_name = d.table_name AND s.member = d.member AND s.tracked <> d.tracked
    ) AS expires
    FROM stored d
),
outcomes AS (
    SELECT table_name, if(expires, 'expired', 'kept') AS action FROM judged
    UNION ALL SELECT table_name, 'inserted'
        FROM (FROM source EXCEPT SELECT table_name, member, tracked FROM judged WHERE is_current AND NOT expires)
    UNION ALL SELECT dimension, 'kept' FROM dim_names
    UNION ALL SELECT dimension, 'inserted' FROM new_names
    UNION ALL SELECT 'date', 'inserted' FROM calendar
)
SELECT table_name, count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'expired') AS expired, count(action) AS total_rows
FROM unnest(['country', 'region', 'state', 'category', 'segment', 'ship_mode', 'date',
             'city', 'subcategory', 'product', 'customer']) AS tables(table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY ALL
