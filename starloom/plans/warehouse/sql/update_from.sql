WITH catalogue AS (
    SELECT
        product_name, product_description, product_price, max(product_type) AS type, true AS listed
    FROM src2_catalogue
    GROUP BY ALL
)
SELECT d_product.* REPLACE (if(listed, type, product_type) AS product_type)
FROM d_product
NATURAL LEFT JOIN catalogue
