WITH facts AS MATERIALIZED (SELECT *, row_number() OVER () AS fact_no FROM named_facts),
customers AS (
    SELECT fact_no, coalesce(
        max([epoch_us(effective_from), d.customer_key])
            FILTER (strftime(effective_from, '%Y%m%d')::BIGINT <= order_date_key),
        min([epoch_us(effective_from), d.customer_key]))[2] AS found
    FROM facts JOIN dim_customer d USING (customer_id) GROUP BY fact_no
),
products AS (
    SELECT fact_no, coalesce(
        max([epoch_us(effective_from), d.product_key])
            FILTER (strftime(effective_from, '%Y%m%d')::BIGINT <= order_date_key),
        min([epoch_us(effective_from), d.product_key]))[2] AS found
    FROM facts JOIN dim_product d USING (product_id) GROUP BY fact_no
)
SELECT order_id, order_date_key, customer_key, product_key,
       coalesce(customers.found, customer_key) AS as_of_customer_key,
       coalesce(products.found, product_key) AS as_of_product_key,
       as_of_customer_key <> customer_key OR as_of_product_key <> product_key AS moved, revenue
FROM facts LEFT JOIN customers USING (fact_no) LEFT JOIN products USING (fact_no)
