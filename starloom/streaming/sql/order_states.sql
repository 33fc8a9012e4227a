SELECT
    order_id,
    arg_max(order_status, stage) AS furthest_status,
    max(order_completion_date) AS order_completion_date,
    count(*) AS rows_seen,
    count(*) - count(stage) AS odd_status_rows
FROM (
    SELECT *, list_position(['created', 'in progress', 'delivery', 'done'], order_status) AS stage
    FROM src3_orders
)
WHERE order_id IS NOT NULL
GROUP BY order_id
