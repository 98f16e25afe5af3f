WITH first_source AS (
    SELECT DISTINCT [customer_id] AS member, [customer_name, member_key::TEXT] AS tracked
    FROM lines JOIN dim_names ON is_current AND dimension = 'segment' AND member_name = segment
),
first_judged AS (
    SELECT *, EXISTS (FROM first_source s WHERE s.member = d.member AND s.tracked <> d.tracked) AS expires
    FROM (SELECT [customer_id] AS member, [customer_name, segment_key::TEXT] AS tracked
          FROM dim_customer WHERE is_current) d
),
first_inserted AS (FROM first_source EXCEPT SELECT member, tracked FROM first_judged WHERE NOT expires),
second_source AS (
    FROM first_source
    UNION SELECT [customer_id], [customer_name, 'new ' || segment]
    FROM lines JOIN new_names ON dimension = 'segment' AND member_name = segment
),
second_judged AS (
    SELECT *, EXISTS (FROM second_source s WHERE s.member = d.member AND s.tracked <> d.tracked) AS expires
    FROM (SELECT member, tracked FROM first_judged WHERE NOT expires UNION ALL FROM first_inserted) d
),
second_inserted AS (FROM second_source EXCEPT SELECT member, tracked FROM second_judged WHERE NOT expires)
SELECT 1 AS request_no, 'customer' AS table_name, 'success' AS status,
       (SELECT count(*) FROM first_inserted) AS inserted,
       (SELECT count(*) FROM first_judged WHERE expires) AS expired
UNION ALL SELECT 2, 'segment', 'success', count(*), 0 FROM new_names WHERE dimension = 'segment'
UNION ALL SELECT 3, 'invoice', 'failed', NULL, NULL
UNION ALL SELECT 4, 'customer', 'success', (SELECT count(*) FROM second_inserted),
                 (SELECT count(*) FROM second_judged WHERE expires)
