WITH states AS (
    SELECT DISTINCT ON (customer_id, loaded_at) customer_id, loaded_at, customer_name, segment
    FROM lines WHERE customer_id IS NOT NULL AND segment IS NOT NULL ORDER BY line_id DESC
),
changes AS (
    FROM states
    QUALIFY [customer_name, segment] IS DISTINCT FROM
            lag([customer_name, segment]) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT customer_id, (row_number() OVER history)::INT AS version_no, customer_name, segment,
       lead(loaded_at) OVER history IS NULL AS is_current, loaded_at AS effective_from,
       coalesce(strftime(lead(loaded_at) OVER history, '%Y-%m-%d %H:%M:%S.%g'),
                '9999-12-31 23:59:59.999') AS effective_to
FROM changes WINDOW history AS (PARTITION BY customer_id ORDER BY loaded_at)
