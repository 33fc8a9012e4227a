WITH RECURSIVE items AS (
    SELECT DISTINCT (customer_id, strftime(order_created_date, '%Y-%m')) AS basket, product_type
    FROM f_order
    JOIN d_product USING (product_id)
    WHERE order_created_date IS NOT NULL AND product_type IS NOT NULL
),
subsets AS (
    SELECT basket, product_type AS categories, product_type AS last_type, 1 AS set_size FROM items
    UNION ALL
    SELECT basket, categories || '|' || product_type, product_type, set_size + 1
    FROM subsets
    JOIN items USING (basket)
    WHERE product_type > last_type
),
total AS (SELECT count(DISTINCT basket) FROM items)
SELECT categories, set_size, count(*) AS baskets, count(*) / (FROM total) AS support
FROM subsets
GROUP BY categories, set_size
HAVING count(*) * 100 >= (FROM total)
