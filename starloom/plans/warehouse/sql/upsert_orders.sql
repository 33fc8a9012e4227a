-- All but order_id, since the ids of inserted orders are arbitrary.
WITH winners AS (SELECT *, true AS arrived FROM ${resolve_keys})
SELECT
    order_id AS old_id, product_id, craftsman_id, customer_id, order_created_date,
    if(arrived, w.order_completion_date, o.order_completion_date) AS order_completion_date,
    if(arrived, w.order_status, o.order_status) AS order_status,
    if(arrived, TIMESTAMPTZ '2024-07-15 00:00:00+00', o.load_dttm) AS load_dttm,
    CASE WHEN old_id IS NULL THEN 'inserted' WHEN arrived THEN 'updated' ELSE 'kept' END AS action
FROM f_order o
FULL JOIN winners w USING (product_id, craftsman_id, customer_id, order_created_date)
