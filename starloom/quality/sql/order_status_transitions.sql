SELECT
    was.order_status AS old_status,
    now.order_status AS new_status,
    count(*) AS count_order,
    count(now.order_completion_date) FILTER (was.order_completion_date IS NULL) AS completion_set,
    count(was.order_completion_date) FILTER (now.order_completion_date IS NULL)
        AS completion_cleared,
    count(*) FILTER (was.order_completion_date <> now.order_completion_date) AS completion_moved
FROM ${upsert_orders} now
JOIN f_order was ON was.order_id = now.old_id
WHERE action = 'updated'
GROUP BY ALL
