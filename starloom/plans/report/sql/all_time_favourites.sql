SELECT customer_id, product_type AS top_product_category, craftsman_id AS top_craftsman_id
FROM ${top_per_group}
LEFT JOIN (SELECT * FROM ${rank_categories} WHERE rank_count_product = 1) USING (customer_id)
