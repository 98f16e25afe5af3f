WITH compared AS (
    SELECT *, customer_id IS NULL OR (customer_name, segment_key) IS DISTINCT FROM
              lag((customer_name, segment_key)) OVER (PARTITION BY customer_id ORDER BY effective_from, customer_key)
              AS starts_run,
           (SELECT count(*) FROM fact_sales f WHERE f.customer_key = d.customer_key) AS facts
    FROM dim_customer d
),
runs AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY customer_id ORDER BY effective_from, customer_key) AS run
    FROM compared
)
SELECT max(customer_key) FILTER (starts_run) AS customer_key, customer_id, customer_name, segment_key,
       bool_or(is_current) AS is_current, max(effective_from) FILTER (starts_run) AS effective_from,
       strftime(max(effective_to), '%Y-%m-%d %H:%M:%S.%g') AS effective_to, count(*) AS merged_versions,
       sum(facts)::BIGINT AS fact_rows, sum(if(starts_run, 0, facts))::BIGINT AS moved_facts
FROM runs GROUP BY customer_id, run, customer_name, segment_key
