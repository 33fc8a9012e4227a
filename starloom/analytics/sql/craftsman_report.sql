WITH orders AS (
    SELECT
        *,
        count(product_type) OVER (PARTITION BY craftsman_id, report_period, product_type) AS of_type
    FROM ${joined_orders}
)
SELECT
    craftsman_id, craftsman_name, report_period,
    count(*) AS count_order,
    count(DISTINCT customer_id) AS count_customers,
    sum(product_price)::DECIMAL(15, 2) AS gross_money,
    round(sum(product_price) * 0.1)::BIGINT AS platform_money,
    round((sum(product_price) * 1000)::BIGINT // count(product_price) * 0.001, 2)::DECIMAL(10, 2)
        AS avg_price_order,
    median(diff_order_date)::DECIMAL(10, 1) AS median_time_order_completed,
    first(product_type ORDER BY of_type DESC, product_type) AS top_product_category,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(*) FILTER (order_status <> 'done') AS count_order_not_done
FROM orders
GROUP BY ALL
