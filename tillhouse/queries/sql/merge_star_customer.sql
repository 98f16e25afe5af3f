SELECT customer_key AS prior_key,
       d.customer_id,
       if(s.customer_id IS NULL, d.customer_name, s.customer_name) AS customer_name,
       if(s.customer_id IS NULL, d.segment, s.segment) AS segment,
       is_current, effective_from, strftime(effective_to, '%Y-%m-%d %H:%M:%S.%g') AS effective_to,
       if(s.customer_id IS NULL, 'kept', 'updated') AS action
FROM star_customer d LEFT JOIN last_customers s ON s.customer_id = d.customer_id
UNION ALL
SELECT NULL, *, true, TIMESTAMP '2027-01-01', '9999-12-31 23:59:59.999', 'inserted'
FROM (
    SELECT customer_id, customer_name, segment FROM last_customers ANTI JOIN star_customer USING (customer_id)
    UNION SELECT customer_id, customer_name, segment FROM lines WHERE customer_id IS NULL
)
