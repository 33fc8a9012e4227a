SELECT
    order_id,
    customer_id,
    report_period,
    if(customer_id IN (SELECT customer_id FROM ${stored_report_keys}), customer_id, NULL)
        AS exist_customer_id
FROM ${changed_since}
