SELECT * EXCLUDE (load_dttm)
FROM f_order
JOIN d_product USING (product_id)
WHERE COLUMNS('order_created_date|product_(?:name|description|price)') IS NOT NULL
