WITH order_days AS (
    SELECT
        customer_name,
        customer_email,
        order_created_date AS valid_from,
        max(customer_address) AS customer_address
    FROM (SELECT * FROM src1_orders_wide UNION ALL BY NAME SELECT * FROM src2_orders)
    GROUP BY ALL
),
moves AS (
    SELECT *
    FROM order_days
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY customer_address IS DISTINCT FROM
        lag(customer_address) OVER (PARTITION BY customer_name, customer_email ORDER BY valid_from)
)
SELECT
    customer_name, customer_email,
    (row_number() OVER history)::INT AS version,
    customer_address, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM moves
WINDOW history AS (PARTITION BY customer_name, customer_email ORDER BY valid_from)
