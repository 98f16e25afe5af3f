WITH judged AS (
    SELECT *, CASE WHEN effective_from > TIMESTAMP '2025-07-01' THEN 'removed'
                   WHEN NOT is_current AND effective_to > TIMESTAMP '2025-07-01' THEN 'reopened'
                   ELSE 'kept' END AS action
    FROM dim_customer
)
SELECT customer_key, customer_id, action, is_current OR action = 'reopened' AS is_current, effective_from,
       if(action = 'reopened', '9999-12-31 23:59:59.999', strftime(effective_to, '%Y-%m-%d %H:%M:%S.%g'))
           AS effective_to,
       (SELECT count(*) FROM fact_sales f WHERE f.customer_key = d.customer_key AND action = 'removed')
           AS stranded_facts
FROM judged d
