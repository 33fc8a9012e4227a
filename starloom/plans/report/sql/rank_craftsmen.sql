SELECT *, row_number() OVER best_first AS rank_count_craftsman_orders
FROM ${craftsman_counts}
WINDOW best_first AS (PARTITION BY customer_id ORDER BY count_craftsman_orders DESC, craftsman_id)
