WITH customers AS (
    SELECT
        bool_or(source = 'src1') AS in_src1,
        bool_or(source = 'src2') AS in_src2,
        bool_or(source = 'src3') AS in_src3,
        bool_or(source = 'ext') AS in_ext,
        bool_or(source IS NULL) AS known
    FROM (
        SELECT 'src1' AS source, * FROM src1_orders_wide
        UNION ALL BY NAME SELECT 'src2' AS source, * FROM src2_orders
        UNION ALL BY NAME SELECT 'src3' AS source, * FROM src3_customers
        UNION ALL BY NAME SELECT 'ext' AS source, * FROM ext_customers
        UNION ALL BY NAME SELECT * FROM d_customer
    )
    WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
    GROUP BY customer_name, customer_email
    HAVING count(source) > 0
)
SELECT * EXCLUDE (known), count(*) AS customers, count(*) FILTER (known) AS in_warehouse
FROM customers
GROUP BY ALL
