SELECT DISTINCT ON (product_id, craftsman_id, customer_id, order_created_date) *
FROM ${resolve_order_keys}
WHERE order_created_date IS NOT NULL
ORDER BY order_completion_date DESC, order_status
