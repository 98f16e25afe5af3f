WITH RECURSIVE shown AS (
    SELECT DISTINCT customer_id, postal_code,
           translate(customer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM lines WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT one.customer_id AS near, other.customer_id AS far
    FROM shown one JOIN shown other USING (name, postal_code) WHERE name <> '' AND postal_code <> ''
),
reachable AS (
    SELECT customer_id, customer_id AS reached FROM shown
    UNION SELECT customer_id, far FROM reachable JOIN links ON near = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
