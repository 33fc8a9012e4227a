WITH copies AS (
    SELECT product_id, craftsman_id, customer_id, order_created_date, count(*) AS n
    FROM f_order
    GROUP BY ALL
)
SELECT 'not_null' AS rule, 'order_created_date' AS column_name, sum(n)::BIGINT AS bad_rows
FROM copies
WHERE order_created_date IS NULL
HAVING count(*) > 0
UNION ALL
SELECT 'unique', 'product_id,craftsman_id,customer_id,order_created_date', sum(n)::BIGINT
FROM copies
WHERE n > 1 AND order_created_date IS NOT NULL
HAVING count(*) > 0
