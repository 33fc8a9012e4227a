SELECT order_id, date_diff('day', order_created_date, order_completion_date)::INT AS diff_order_date
FROM f_order
