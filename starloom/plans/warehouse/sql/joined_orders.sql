-- The orders that have all three dimension rows, with everything that is known about them.
SELECT
    * EXCLUDE (load_dttm),
    seller.load_dttm AS craftsman_load_dttm,
    item.load_dttm AS product_load_dttm,
    buyer.load_dttm AS customer_load_dttm,
    o.load_dttm AS order_load_dttm,
    greatest(o.load_dttm, seller.load_dttm, item.load_dttm, buyer.load_dttm) AS changed_at,
    changed_at > TIMESTAMPTZ '2024-06-01 00:00:00+00' AS is_changed,
    strftime(order_created_date, '%Y-%m') AS report_period,
    date_diff('day', order_created_date, order_completion_date)::INT AS diff_order_date
FROM f_order o
JOIN d_craftsman seller USING (craftsman_id)
JOIN d_product item USING (product_id)
JOIN d_customer buyer USING (customer_id)
