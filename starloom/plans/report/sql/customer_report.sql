WITH orders AS (
    SELECT
        *,
        count(product_type) OVER (PARTITION BY customer_id, report_period, product_type) AS of_type,
        count(*) OVER (PARTITION BY customer_id, report_period, craftsman_id) AS of_craftsman
    FROM ${joined_orders}
)
SELECT
    customer_id, customer_name, customer_address, customer_birthday, customer_email,
    sum(product_price)::DECIMAL(15, 2) AS customer_money,
    round(sum(product_price) * 0.1)::BIGINT AS platform_money,
    count(*) AS count_order,
    -- Whole thousandths are enough for exact rounding; avg would go through floating point.
    round((sum(product_price) * 1000)::BIGINT // count(product_price) * 0.001, 2)::DECIMAL(10, 2)
        AS avg_price_order,
    median(diff_order_date)::DECIMAL(10, 1) AS median_time_order_completed,
    first(product_type ORDER BY of_type DESC, product_type) AS top_product_category,
    first(craftsman_id ORDER BY of_craftsman DESC, craftsman_id)::VARCHAR AS top_craftsman_id,
    count(*) FILTER (order_status = 'created') AS count_order_created,
    count(*) FILTER (order_status = 'in progress') AS count_order_in_progress,
    count(*) FILTER (order_status = 'delivery') AS count_order_delivery,
    count(*) FILTER (order_status = 'done') AS count_order_done,
    count(*) FILTER (order_status <> 'done') AS count_order_not_done,
    report_period
FROM orders
GROUP BY ALL
