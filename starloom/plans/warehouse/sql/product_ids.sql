SELECT product_name, product_description, product_price, min(product_id) AS product_id
FROM d_product
GROUP BY ALL
