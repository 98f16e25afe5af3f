WITH segments AS (
    SELECT member_name AS segment, member_key::TEXT AS parent
    FROM dim_names WHERE is_current AND dimension = 'segment'
    UNION ALL SELECT member_name, 'new ' || member_name FROM new_names WHERE dimension = 'segment'
),
source AS (SELECT DISTINCT customer_id, customer_name, parent FROM lines JOIN segments USING (segment)),
judged AS (
    SELECT customer_id, customer_name, segment_key::TEXT AS parent, EXISTS (
        FROM source s
        WHERE s.customer_id IS NOT DISTINCT FROM d.customer_id
          AND (s.customer_name IS DISTINCT FROM d.customer_name OR s.parent <> d.segment_key::TEXT)
    ) AS expires
    FROM dim_customer d WHERE is_current
)
SELECT position, table_name, 'success' AS status,
       (SELECT count(*) FROM new_names WHERE dimension = table_name) AS inserted, 0::BIGINT AS expired
FROM (VALUES (1, 'country'), (2, 'region'), (3, 'state'), (4, 'category'), (5, 'segment'), (6, 'ship_mode'))
    AS tables(position, table_name)
UNION ALL SELECT 7, 'date', 'success', count(*), 0 FROM calendar
UNION ALL SELECT 11, 'customer', 'success',
    (SELECT count(*) FROM (FROM source EXCEPT SELECT * EXCLUDE (expires) FROM judged WHERE NOT expires)),
    (SELECT count(*) FROM judged WHERE expires)
UNION ALL SELECT *, 'skipped', NULL, NULL
    FROM (VALUES (8, 'city'), (9, 'subcategory'), (10, 'product'), (12, 'sales'))
