SELECT
    order_id, customer_id, customer_name, craftsman_id, craftsman_name, product_id, product_name,
    product_type, product_price, order_created_date, order_completion_date, order_status,
    diff_order_date, report_period, changed_at
FROM ${joined_orders}
