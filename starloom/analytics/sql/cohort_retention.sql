WITH orders AS (
    SELECT *, min(order_created_date) OVER (PARTITION BY customer_id) AS first_day
    FROM f_order
    WHERE order_created_date IS NOT NULL
),
cohorts AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort, count(DISTINCT customer_id) AS cohort_size
    FROM orders
    GROUP BY ALL
)
SELECT
    cohort,
    date_diff('month', first_day, order_created_date)::INT AS month_offset,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(*) AS count_order,
    active_customers / cohort_size AS retention
FROM orders
JOIN cohorts ON cohort = strftime(first_day, '%Y-%m')
GROUP BY cohort, month_offset, cohort_size
