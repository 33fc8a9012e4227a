SELECT customer_id, product_type, count(*) AS count_product
FROM ${joined_orders}
WHERE product_type IS NOT NULL
GROUP BY ALL
