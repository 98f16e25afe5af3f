WITH sales AS (
    SELECT customer_id, day, revenue,
           date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM named_facts JOIN calendar ON date_key = order_date_key WHERE customer_id IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(revenue)::DECIMAL(28, 4) AS revenue
FROM sales JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
