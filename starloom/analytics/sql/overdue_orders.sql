SELECT order_id, craftsman_id, customer_id, order_status, waiting_days, median_days
FROM (
    SELECT
        *,
        (DATE '2024-07-01' - order_created_date)::INT AS waiting_days,
        (median(order_completion_date - order_created_date) OVER (PARTITION BY craftsman_id))
            ::DECIMAL(10, 1) AS median_days
    FROM f_order
)
WHERE order_status IN ('created', 'in progress', 'delivery')
    AND order_completion_date IS NULL
    AND waiting_days > median_days
