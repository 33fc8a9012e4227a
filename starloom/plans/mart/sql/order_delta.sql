WITH orders AS ${joined_orders}
SELECT
    order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email,
    product_id, product_price, product_type, diff_order_date, order_status, report_period,
    if(customer_id IN (SELECT customer_id FROM orders WHERE NOT is_changed), customer_id, NULL)
        AS exist_customer_id,
    craftsman_id,
    craftsman_load_dttm,
    customer_load_dttm AS customers_load_dttm,
    product_load_dttm AS products_load_dttm
FROM orders
WHERE is_changed
