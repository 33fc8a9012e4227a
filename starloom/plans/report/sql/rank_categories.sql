SELECT *, row_number() OVER best_first AS rank_count_product
FROM ${category_counts}
WINDOW best_first AS (PARTITION BY customer_id ORDER BY count_product DESC, product_type)
