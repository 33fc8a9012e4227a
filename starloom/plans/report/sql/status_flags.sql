SELECT
    order_id,
    if(order_status = 'created', 1, 0) AS is_created,
    if(order_status = 'in progress', 1, 0) AS is_in_progress,
    if(order_status = 'delivery', 1, 0) AS is_delivery,
    if(order_status = 'done', 1, 0) AS is_done,
    if(order_status <> 'done', 1, 0) AS is_not_done
FROM f_order
