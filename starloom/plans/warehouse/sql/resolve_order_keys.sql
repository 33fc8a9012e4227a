SELECT
    product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status
FROM (SELECT * EXCLUDE (product_id, craftsman_id, customer_id) FROM ${staged_records})
NATURAL JOIN ${craftsman_ids}
NATURAL JOIN ${product_ids}
NATURAL JOIN ${customer_ids}
